SELECT
    crash_id,
    unit_nbr,
    tot_injry_cnt,
    death_cnt,
    try_cast(trunc(try_cast(tot_injry_cnt AS DOUBLE)) AS INTEGER) AS injuries,
    try_cast(trunc(try_cast(death_cnt AS DOUBLE)) AS INTEGER) AS deaths
FROM units
