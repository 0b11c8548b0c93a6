WITH stated AS (
    SELECT crash_id, sum(deaths)::BIGINT AS deaths
    FROM (
        SELECT crash_id, max(death_cnt::INTEGER) AS deaths
        FROM units
        WHERE regexp_full_match(death_cnt, '[0-9]{1,9}')
        GROUP BY crash_id, unit_nbr
    )
    GROUP BY crash_id
),
killed AS (
    SELECT crash_id, count(DISTINCT [unit_nbr, prsn_nbr]) AS people
    FROM persons
    WHERE prsn_injry_sev_id = 'KILLED'
    GROUP BY crash_id
)
SELECT
    crash_id,
    coalesce(deaths, 0) AS stated_deaths,
    coalesce(people, 0) AS killed_persons,
    stated_deaths - killed_persons AS difference
FROM stated
FULL JOIN killed USING (crash_id)
WHERE crash_id IS NOT NULL AND difference <> 0
