WITH states AS (
    SELECT veh_lic_state_id, rank() OVER (ORDER BY count(DISTINCT [crash_id, unit_nbr]) DESC) AS state_rank
    FROM units
    WHERE veh_lic_state_id <> 'NA'
    GROUP BY veh_lic_state_id
)
SELECT crash_id, unit_nbr, veh_lic_state_id, state_rank
FROM units
JOIN states USING (veh_lic_state_id)
WHERE state_rank <= 25
