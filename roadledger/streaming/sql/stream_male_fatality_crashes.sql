SELECT crash_id, count(*) AS person_rows, min(report_ts) AS first_report_ts, max(report_ts) AS last_report_ts
FROM persons
WHERE prsn_injry_sev_id = 'KILLED' AND prsn_gndr_id = 'MALE'
GROUP BY crash_id
