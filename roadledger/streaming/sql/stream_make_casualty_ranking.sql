WITH filings AS (
    SELECT
        *,
        try_cast(trunc(try_cast(tot_injry_cnt AS DOUBLE) + try_cast(death_cnt AS DOUBLE)) AS INTEGER) AS casualties
    FROM (SELECT DISTINCT * FROM units)
)
SELECT
    veh_make_id,
    count(*) AS unit_rows,
    sum(casualties)::BIGINT AS casualty_count,
    rank() OVER (ORDER BY sum(casualties) DESC NULLS LAST) AS injury_rank
FROM filings
WHERE veh_make_id <> 'NA'
GROUP BY veh_make_id
