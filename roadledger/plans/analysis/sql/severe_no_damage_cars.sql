SELECT
    crash_id,
    unit_nbr,
    report_ts,
    vin,
    veh_make_id,
    fin_resp_type_id,
    veh_dmag_scl_1_id,
    veh_dmag_scl_2_id,
    (SELECT count(*) FROM charges WHERE crash_id = u.crash_id AND unit_nbr = u.unit_nbr) AS charge_rows
FROM (SELECT DISTINCT * FROM units) AS u
ANTI JOIN damages USING (crash_id)
WHERE contains(veh_body_styl_id, 'CAR') AND fin_resp_type_id <> 'NA'
    AND (regexp_matches(veh_dmag_scl_1_id, '[5-9]') OR regexp_matches(veh_dmag_scl_2_id, '[5-9]'))
