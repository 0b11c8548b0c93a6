SELECT crash_id, min(report_ts) AS first_report_ts
FROM units
ANTI JOIN damages USING (crash_id)
WHERE contains(veh_body_styl_id, 'CAR') AND fin_resp_type_id <> 'NA'
    AND (regexp_matches(veh_dmag_scl_1_id, '[5-9]') OR regexp_matches(veh_dmag_scl_2_id, '[5-9]'))
GROUP BY crash_id
