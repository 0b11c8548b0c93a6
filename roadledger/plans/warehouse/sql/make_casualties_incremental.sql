WITH filings AS (
    SELECT
        *,
        try_cast(trunc(try_cast(tot_injry_cnt AS DOUBLE) + try_cast(death_cnt AS DOUBLE)) AS INTEGER) AS casualties
    FROM (SELECT DISTINCT * FROM units)
),
used AS (
    SELECT date_trunc('month', report_ts)::DATE AS filed_month, veh_make_id, casualties
    FROM filings
    WHERE report_ts IS NOT NULL AND veh_make_id <> 'NA'
)
SELECT
    report_month,
    veh_make_id,
    sum(casualties)::BIGINT AS casualty_count,
    rank() OVER (PARTITION BY report_month ORDER BY sum(casualties) DESC NULLS LAST) AS injury_rank
FROM (SELECT DISTINCT filed_month AS report_month FROM used)
JOIN used ON filed_month <= report_month
GROUP BY report_month, veh_make_id
QUALIFY injury_rank BETWEEN 5 AND 15
