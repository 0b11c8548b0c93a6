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
SELECT
    crash_id,
    unit_nbr,
    veh_make_id,
    bool_or(veh_lic_state_id IN (FROM top_states) AND veh_color_id IN (FROM top_colours)) IS TRUE AS in_top_lists
FROM units
SEMI JOIN (FROM charges WHERE contains(charge, 'SPEED')) USING (crash_id, unit_nbr)
SEMI JOIN (FROM restrictions WHERE drvr_lic_restric_id <> 'UNLICENSED') USING (crash_id, unit_nbr)
WHERE contains(veh_body_styl_id, 'CAR')
GROUP BY crash_id, unit_nbr, veh_make_id
