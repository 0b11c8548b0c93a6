SELECT veh_make_id, count(DISTINCT [crash_id, unit_nbr]) AS unit_count FROM units GROUP BY veh_make_id
