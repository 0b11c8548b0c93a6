SELECT crash_id, unit_nbr, veh_body_styl_id, veh_make_id FROM units ANTI JOIN damages USING (crash_id)
