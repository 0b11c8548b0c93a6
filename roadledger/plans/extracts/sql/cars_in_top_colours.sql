WITH top_colours AS (
    SELECT veh_color_id
    FROM units
    WHERE veh_color_id <> 'NA'
    GROUP BY veh_color_id
    QUALIFY rank() OVER (ORDER BY count(DISTINCT [crash_id, unit_nbr]) DESC) <= 10
)
SELECT crash_id, unit_nbr, veh_body_styl_id, veh_make_id, veh_color_id
FROM units
SEMI JOIN top_colours USING (veh_color_id)
WHERE contains(veh_body_styl_id, 'CAR')
