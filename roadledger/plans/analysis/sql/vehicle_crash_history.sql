WITH crashes AS (
    SELECT vin, crash_id, min(crash_ts) AS crash_ts
    FROM units
    WHERE crash_id IS NOT NULL AND crash_ts IS NOT NULL AND length(vin) = 17
    GROUP BY vin, crash_id
)
SELECT
    *,
    row_number() OVER by_time AS crash_no,
    (crash_ts::DATE - lag(crash_ts::DATE) OVER by_time)::INTEGER AS days_since_previous,
    (SELECT count(*) FROM crashes WHERE vin = c.vin AND c.crash_ts::DATE - crash_ts::DATE BETWEEN 1 AND 365)
        AS crashes_prior_year
FROM crashes AS c
WINDOW by_time AS (PARTITION BY vin ORDER BY crash_ts, crash_id)
