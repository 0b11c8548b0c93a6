WITH filings AS (
    SELECT
        *,
        try_cast(trunc(try_cast(tot_injry_cnt AS DOUBLE) + try_cast(death_cnt AS DOUBLE)) AS INTEGER) AS casualties
    FROM (SELECT DISTINCT * FROM units)
)
SELECT
    veh_lic_state_id,
    crash_id,
    sum(casualties)::BIGINT AS casualty_count,
    rank() OVER (PARTITION BY veh_lic_state_id ORDER BY sum(casualties) DESC) AS crash_rank
FROM filings
WHERE crash_id IS NOT NULL AND veh_lic_state_id <> 'NA'
GROUP BY veh_lic_state_id, crash_id
HAVING sum(casualties) > 0
QUALIFY crash_rank <= 10
