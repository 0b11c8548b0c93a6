WITH top_states AS (
    SELECT veh_lic_state_id
    FROM units
    WHERE veh_lic_state_id <> 'NA'
    GROUP BY veh_lic_state_id
    QUALIFY rank() OVER (ORDER BY count(DISTINCT [crash_id, unit_nbr]) DESC) <= 25
),
top_colours AS (
    SELECT veh_color_id
    FROM units
    WHERE veh_color_id <> 'NA'
    GROUP BY veh_color_id
    QUALIFY rank() OVER (ORDER BY count(DISTINCT [crash_id, unit_nbr]) DESC) <= 10
)
SELECT veh_make_id, count(*) AS unit_count, rank() OVER (ORDER BY count(*) DESC) AS make_rank
FROM (
    SELECT DISTINCT crash_id, unit_nbr, veh_make_id
    FROM units
    SEMI JOIN top_states USING (veh_lic_state_id)
    SEMI JOIN top_colours USING (veh_color_id)
    SEMI JOIN (FROM charges WHERE contains(charge, 'SPEED')) USING (crash_id, unit_nbr)
    SEMI JOIN (FROM restrictions WHERE drvr_lic_restric_id <> 'UNLICENSED') USING (crash_id, unit_nbr)
    WHERE contains(veh_body_styl_id, 'CAR')
)
GROUP BY veh_make_id
QUALIFY make_rank <= 5
