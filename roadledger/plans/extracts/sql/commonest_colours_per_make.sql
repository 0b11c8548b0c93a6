SELECT veh_make_id, veh_color_id, count(DISTINCT [crash_id, unit_nbr]) AS unit_count
FROM units
WHERE veh_color_id <> 'NA'
GROUP BY veh_make_id, veh_color_id
QUALIFY unit_count = max(unit_count) OVER (PARTITION BY veh_make_id)
