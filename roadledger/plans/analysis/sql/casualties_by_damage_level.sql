WITH filings AS (
    SELECT
        *,
        try_cast(trunc(try_cast(tot_injry_cnt AS DOUBLE) + try_cast(death_cnt AS DOUBLE)) AS INTEGER) AS casualties
    FROM (SELECT DISTINCT * FROM units)
),
rated AS (
    SELECT *, regexp_extract(veh_dmag_scl_1_id, '[0-9]+') AS run_1, regexp_extract(veh_dmag_scl_2_id, '[0-9]+') AS run_2
    FROM filings
)
SELECT
    greatest(
        CASE WHEN length(run_1) BETWEEN 1 AND 9 THEN run_1::INTEGER END,
        CASE WHEN length(run_2) BETWEEN 1 AND 9 THEN run_2::INTEGER END
    ) AS damage_level,
    (fin_resp_type_id <> 'NA') IS TRUE AS insured,
    count(*) AS unit_rows,
    sum(casualties)::BIGINT AS casualty_count,
    avg(casualties) AS mean_casualties
FROM rated
GROUP BY ALL
