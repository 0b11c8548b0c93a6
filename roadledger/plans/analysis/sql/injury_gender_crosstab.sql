-- Wrapping the id in a list makes null count as a value.
SELECT
    prsn_injry_sev_id,
    count(*) AS person_rows,
    count(DISTINCT [crash_id]) FILTER (prsn_gndr_id = 'MALE') AS male_crashes,
    count(DISTINCT [crash_id]) FILTER (prsn_gndr_id = 'FEMALE') AS female_crashes,
    count(DISTINCT [crash_id]) FILTER (prsn_gndr_id IS NULL OR prsn_gndr_id NOT IN ('MALE', 'FEMALE')) AS other_crashes,
    count(DISTINCT [crash_id]) AS all_crashes
FROM persons
GROUP BY prsn_injry_sev_id
