SELECT veh_color_id, count(*) AS unit_count, rank() OVER (ORDER BY count(*) DESC) AS colour_rank
FROM (SELECT DISTINCT crash_id, unit_nbr, veh_color_id FROM units WHERE veh_color_id <> 'NA')
GROUP BY veh_color_id
QUALIFY colour_rank <= 10
