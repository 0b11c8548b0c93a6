SELECT crash_id, unit_nbr, vin, veh_body_styl_id, veh_make_id, veh_color_id, veh_lic_state_id FROM units
