SELECT crash_id, unit_nbr, veh_body_styl_id, fin_resp_type_id, veh_dmag_scl_1_id, veh_dmag_scl_2_id
FROM units
WHERE contains(veh_body_styl_id, 'CAR') AND fin_resp_type_id <> 'NA'
    AND (regexp_matches(veh_dmag_scl_1_id, '[5-9]') OR regexp_matches(veh_dmag_scl_2_id, '[5-9]'))
