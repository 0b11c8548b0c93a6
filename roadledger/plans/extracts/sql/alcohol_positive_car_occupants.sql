SELECT crash_id, unit_nbr, veh_body_styl_id, veh_make_id, prsn_nbr, drvr_zip
FROM (SELECT DISTINCT * FROM units)
JOIN persons USING (crash_id, unit_nbr)
WHERE prsn_alc_rslt_id = 'Positive' AND drvr_zip IS NOT NULL AND contains(veh_body_styl_id, 'CAR')
