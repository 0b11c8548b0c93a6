SELECT
    veh_lic_state_id,
    count(*) AS offences,
    count(*) FILTER (contains(charge, 'SPEED')) AS speeding_offences,
    rank() OVER (ORDER BY count(*) DESC) AS offence_rank
FROM (SELECT DISTINCT * FROM charges WHERE charge IS NOT NULL)
JOIN (SELECT DISTINCT crash_id, unit_nbr, veh_lic_state_id FROM units) USING (crash_id, unit_nbr)
WHERE veh_lic_state_id <> 'NA'
GROUP BY veh_lic_state_id
QUALIFY offence_rank <= 25
