WITH filings AS (
    SELECT * FROM units WHERE crash_id IS NOT NULL AND length(vin) = 17
), votes AS (
    SELECT vin, trait, value, count(DISTINCT crash_id) AS crashes, max(report_ts) AS last_ts
    FROM filings UNPIVOT (value FOR trait IN (veh_make_id, veh_mod_id, veh_mod_year, veh_body_styl_id, veh_color_id))
    WHERE value NOT IN ('NA', 'UNDETERMINED')
    GROUP BY vin, trait, value
), settled AS (
    SELECT vin, trait, first(value ORDER BY crashes DESC, last_ts DESC NULLS LAST, value) AS value, count(*) AS rivals
    FROM votes GROUP BY vin, trait
)
SELECT
    vin,
    crashes,
    max(value) FILTER (trait = 'veh_make_id') AS veh_make_id,
    max(value) FILTER (trait = 'veh_mod_id') AS veh_mod_id,
    max(value) FILTER (trait = 'veh_mod_year') AS veh_mod_year,
    max(value) FILTER (trait = 'veh_body_styl_id') AS veh_body_styl_id,
    max(value) FILTER (trait = 'veh_color_id') AS veh_color_id,
    coalesce(string_agg(trait, ',' ORDER BY trait) FILTER (rivals > 1), '') AS disputed
FROM (SELECT vin, count(DISTINCT crash_id) AS crashes FROM filings GROUP BY vin) LEFT JOIN settled USING (vin)
GROUP BY vin, crashes
