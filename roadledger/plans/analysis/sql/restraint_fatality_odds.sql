WITH ratings AS (
    SELECT crash_id, unit_nbr, regexp_extract(unnest([veh_dmag_scl_1_id, veh_dmag_scl_2_id]), '[0-9]+') AS run
    FROM units
),
levels AS (
    SELECT crash_id, unit_nbr, max(CASE WHEN length(run) BETWEEN 1 AND 9 THEN run::INTEGER END) AS damage_level
    FROM ratings
    GROUP BY crash_id, unit_nbr
),
people AS (
    SELECT DISTINCT *, prsn_rest_id IN ('BELTED', 'HELMET') AS worn, prsn_injry_sev_id = 'KILLED' AS killed
    FROM persons
    WHERE prsn_rest_id IN ('BELTED', 'HELMET', 'UNBELTED', 'NO HELMET')
)
SELECT
    damage_level,
    count(*) FILTER (worn) AS restrained,
    count(*) FILTER (worn AND killed) AS restrained_killed,
    count(*) FILTER (NOT worn) AS unrestrained,
    count(*) FILTER (NOT worn AND killed) AS unrestrained_killed,
    unrestrained_killed / nullif(unrestrained - unrestrained_killed, 0)
        / (nullif(restrained_killed, 0) / nullif(restrained - restrained_killed, 0)) AS odds_ratio
FROM people
JOIN levels USING (crash_id, unit_nbr)
GROUP BY damage_level
