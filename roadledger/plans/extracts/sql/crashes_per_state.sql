SELECT veh_lic_state_id AS plate_state, count(DISTINCT [crash_id]) AS crashes FROM units GROUP BY veh_lic_state_id
