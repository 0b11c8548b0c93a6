SELECT veh_lic_state_id, count(*) AS unit_count, rank() OVER (ORDER BY count(*) DESC) AS state_rank
FROM (SELECT DISTINCT crash_id, unit_nbr, veh_lic_state_id FROM units WHERE veh_lic_state_id <> 'NA')
GROUP BY veh_lic_state_id
QUALIFY state_rank <= 25
