SELECT crash_id, unit_nbr, veh_body_styl_id, veh_make_id, charged, charge
FROM (SELECT DISTINCT * FROM units)
LEFT JOIN (SELECT *, TRUE AS charged FROM charges) USING (crash_id, unit_nbr)
