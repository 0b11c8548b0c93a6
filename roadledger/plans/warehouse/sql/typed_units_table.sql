WITH filings AS (
    SELECT
        *,
        try_cast(trunc(try_cast(tot_injry_cnt AS DOUBLE) + try_cast(death_cnt AS DOUBLE)) AS INTEGER) AS casualties
    FROM (SELECT DISTINCT * FROM units)
)
SELECT
    crash_id,
    unit_nbr,
    report_ts,
    date_trunc('month', crash_ts)::DATE AS crash_month,
    nullif(veh_make_id, 'NA') AS veh_make_id,
    nullif(veh_lic_state_id, 'NA') AS veh_lic_state_id,
    CASE WHEN regexp_full_match(veh_mod_year, '[0-9]{4}') THEN veh_mod_year::INTEGER END AS model_year,
    casualties,
    CASE
        WHEN crash_id IS NULL OR unit_nbr IS NULL THEN 'no_key'
        WHEN casualties IS NULL OR casualties < 0 THEN 'bad_count'
    END AS reject_reason
FROM filings
