SELECT DISTINCT crash_id, veh_lic_state_id FROM units
