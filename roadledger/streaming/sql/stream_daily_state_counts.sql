SELECT
    crash_ts::DATE AS crash_day,
    veh_lic_state_id,
    count(*) AS filings,
    count(*) FILTER (report_ts > crash_ts + INTERVAL 720 HOUR) AS late_filings,
    count(*) FILTER (veh_body_styl_id = 'MOTORCYCLE') AS motorcycle_filings
FROM units
WHERE crash_ts IS NOT NULL
GROUP BY ALL
