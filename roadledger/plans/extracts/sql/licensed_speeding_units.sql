SELECT crash_id, unit_nbr, veh_body_styl_id, veh_make_id
FROM units
SEMI JOIN (FROM charges WHERE contains(charge, 'SPEED')) USING (crash_id, unit_nbr)
SEMI JOIN (FROM restrictions WHERE drvr_lic_restric_id <> 'UNLICENSED') USING (crash_id, unit_nbr)
