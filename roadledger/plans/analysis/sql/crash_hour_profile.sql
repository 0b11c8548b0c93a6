SELECT
    isodow(crash_ts)::INTEGER AS weekday,
    hour(crash_ts)::INTEGER AS crash_hour,
    count(*) AS crashes,
    count(*) FILTER (crash_id IN (SELECT crash_id FROM persons WHERE prsn_injry_sev_id = 'KILLED')) AS fatal_crashes,
    count(*) FILTER (crash_id IN (SELECT crash_id FROM persons WHERE prsn_alc_rslt_id = 'Positive')) AS alcohol_crashes,
    count(*) FILTER (crash_id IN (SELECT crash_id FROM charges WHERE contains(charge, 'SPEED'))) AS speeding_crashes
FROM (SELECT crash_id, min(crash_ts) AS crash_ts FROM units GROUP BY crash_id)
WHERE crash_id IS NOT NULL AND crash_ts IS NOT NULL
GROUP BY weekday, crash_hour
