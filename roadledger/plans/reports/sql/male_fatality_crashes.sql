SELECT count(*) AS crash_count, 'Number of crashes in which male person killed: ' || count(*) AS sentence
FROM (SELECT DISTINCT crash_id FROM persons WHERE prsn_injry_sev_id = 'KILLED' AND prsn_gndr_id = 'MALE')
