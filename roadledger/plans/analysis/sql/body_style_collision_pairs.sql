WITH styles AS (
    SELECT crash_id, veh_body_styl_id AS style, list(DISTINCT unit_nbr) AS unit_numbers
    FROM units
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND veh_body_styl_id <> 'NA'
    GROUP BY ALL
)
SELECT
    a.style AS style_a,
    b.style AS style_b,
    count(*) AS crashes,
    count(*) FILTER (crash_id IN (SELECT crash_id FROM persons WHERE prsn_injry_sev_id = 'KILLED')) AS fatal_crashes
FROM styles AS a
JOIN styles AS b USING (crash_id)
WHERE a.style <= b.style AND list_unique(a.unit_numbers || b.unit_numbers) > 1
GROUP BY a.style, b.style
