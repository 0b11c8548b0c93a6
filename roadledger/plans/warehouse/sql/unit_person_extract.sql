SELECT
    u.crash_id,
    u.unit_nbr,
    veh_body_styl_id,
    veh_make_id,
    p.crash_id IS NOT NULL AS has_person,
    prsn_nbr,
    prsn_injry_sev_id,
    prsn_gndr_id,
    prsn_ethnicity_id,
    prsn_alc_rslt_id,
    drvr_zip
FROM (SELECT DISTINCT * FROM units) AS u
LEFT JOIN persons AS p ON p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
