SELECT
    crash_id,
    unit_nbr,
    veh_make_id,
    tot_injry_cnt,
    death_cnt,
    try_cast(trunc(try_cast(tot_injry_cnt AS DOUBLE) + try_cast(death_cnt AS DOUBLE)) AS INTEGER) AS casualties
FROM units
