WITH filings AS (
    SELECT
        *,
        try_cast(trunc(try_cast(tot_injry_cnt AS DOUBLE) + try_cast(death_cnt AS DOUBLE)) AS INTEGER) AS casualties
    FROM (SELECT DISTINCT * FROM units)
),
calendar AS (
    SELECT unnest(generate_series(min(crash_ts)::DATE, max(crash_ts)::DATE, INTERVAL 1 DAY))::DATE AS crash_day
    FROM filings
)
SELECT
    crash_day,
    count(DISTINCT crash_id) AS crashes,
    coalesce(sum(casualties), 0)::BIGINT AS casualty_count,
    avg(casualty_count) OVER (ORDER BY crash_day ROWS 27 PRECEDING) AS mean_28_days
FROM calendar
LEFT JOIN filings ON crash_ts::DATE = crash_day
GROUP BY crash_day
