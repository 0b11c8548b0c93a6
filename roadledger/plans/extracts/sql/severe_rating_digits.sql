SELECT
    crash_id,
    unit_nbr,
    veh_dmag_scl_1_id,
    veh_dmag_scl_2_id,
    regexp_extract(veh_dmag_scl_1_id, '[5-9]+') AS severe_digits_1,
    regexp_extract(veh_dmag_scl_2_id, '[5-9]+') AS severe_digits_2
FROM units
