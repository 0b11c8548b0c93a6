SELECT
    veh_make_id,
    count(DISTINCT [crash_id, unit_nbr]) AS unit_count,
    rank() OVER (ORDER BY unit_count DESC) AS make_rank
FROM units
WHERE veh_make_id <> 'NA'
GROUP BY veh_make_id
QUALIFY make_rank BETWEEN 5 AND 15
