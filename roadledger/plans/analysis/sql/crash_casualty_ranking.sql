WITH filings AS (
    SELECT
        *,
        try_cast(trunc(try_cast(tot_injry_cnt AS DOUBLE) + try_cast(death_cnt AS DOUBLE)) AS INTEGER) AS casualties
    FROM (SELECT DISTINCT * FROM units)
)
SELECT
    crash_id,
    sum(casualties)::BIGINT AS casualty_count,
    rank() OVER (ORDER BY sum(casualties) DESC NULLS LAST) AS crash_rank,
    row_number() OVER (ORDER BY sum(casualties) DESC NULLS LAST, crash_id) AS list_position
FROM filings
WHERE crash_id IS NOT NULL
GROUP BY crash_id
