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
),
cars AS (
    SELECT
        veh_make_id,
        (crash_id, unit_nbr) AS unit,
        veh_color_id IN (FROM top_colours) AS colour,
        veh_lic_state_id IN (FROM top_states) AS state,
        EXISTS (
            FROM restrictions
            WHERE crash_id = u.crash_id AND unit_nbr = u.unit_nbr AND drvr_lic_restric_id <> 'UNLICENSED'
        ) AS licence,
        EXISTS (FROM charges WHERE crash_id = u.crash_id AND unit_nbr = u.unit_nbr AND contains(charge, 'SPEED'))
            AS speed
    FROM units AS u
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND contains(veh_body_styl_id, 'CAR')
)
SELECT
    veh_make_id,
    count(DISTINCT unit) AS cars,
    count(DISTINCT unit) FILTER (colour) AS in_top_colours,
    count(DISTINCT unit) FILTER (colour AND state) AS in_top_states,
    count(DISTINCT unit) FILTER (colour AND state AND licence) AS licensed,
    count(DISTINCT unit) FILTER (colour AND state AND licence AND speed) AS speeding
FROM cars
GROUP BY veh_make_id
