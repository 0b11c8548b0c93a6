WITH first_filings AS (
    SELECT
        date_trunc('month', min(crash_ts))::DATE AS crash_month,
        greatest(date_diff('month', min(crash_ts), min(report_ts)), 0)::INTEGER AS months_later
    FROM units
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND crash_ts IS NOT NULL AND report_ts IS NOT NULL
    GROUP BY crash_id, unit_nbr
)
SELECT
    crash_month,
    months_later,
    count(*) AS units_filed,
    sum(units_filed) OVER (PARTITION BY crash_month ORDER BY months_later)
        / sum(units_filed) OVER (PARTITION BY crash_month) AS share_on_file
FROM first_filings
GROUP BY crash_month, months_later
