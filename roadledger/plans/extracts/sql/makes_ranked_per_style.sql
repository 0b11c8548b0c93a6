SELECT
    veh_body_styl_id,
    veh_make_id,
    count(DISTINCT [crash_id, unit_nbr]) AS unit_count,
    rank() OVER (PARTITION BY veh_body_styl_id ORDER BY unit_count DESC) AS make_rank
FROM units
GROUP BY veh_body_styl_id, veh_make_id
