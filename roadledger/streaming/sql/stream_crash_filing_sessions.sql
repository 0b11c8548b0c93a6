WITH filings AS (
    SELECT crash_id, report_ts, FALSE AS is_charge FROM units
    UNION ALL SELECT crash_id, report_ts, FALSE FROM persons
    UNION ALL SELECT crash_id, report_ts, TRUE FROM charges
),
paused AS (
    SELECT *, report_ts > lag(report_ts) OVER (PARTITION BY crash_id ORDER BY report_ts) + INTERVAL 168 HOUR AS reopens
    FROM filings
    WHERE crash_id IS NOT NULL AND report_ts IS NOT NULL
)
SELECT
    crash_id,
    min(report_ts) AS first_report_ts,
    max(report_ts) AS last_report_ts,
    count(*) AS filings,
    count(*) FILTER (is_charge) AS charge_filings
FROM (SELECT *, count(*) FILTER (reopens) OVER (PARTITION BY crash_id ORDER BY report_ts) AS session_no FROM paused)
GROUP BY crash_id, session_no
