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
    report_ts,
    veh_make_id,
    contains(veh_body_styl_id, 'CAR') IS TRUE AS is_car,
    (fin_resp_type_id <> 'NA') IS TRUE AS insured,
    (regexp_matches(veh_dmag_scl_1_id, '[5-9]') OR regexp_matches(veh_dmag_scl_2_id, '[5-9]')) IS TRUE AS severe,
    (veh_lic_state_id IN (FROM top_states)) IS TRUE AS top_state,
    (veh_color_id IN (FROM top_colours)) IS TRUE AS top_colour,
    EXISTS (
        FROM restrictions WHERE crash_id = u.crash_id AND unit_nbr = u.unit_nbr AND drvr_lic_restric_id <> 'UNLICENSED'
    ) AS licensed,
    EXISTS (FROM charges WHERE crash_id = u.crash_id AND unit_nbr = u.unit_nbr AND contains(charge, 'SPEED'))
        AS speeding,
    EXISTS (FROM persons WHERE crash_id = u.crash_id AND unit_nbr = u.unit_nbr AND prsn_alc_rslt_id = 'Positive')
        AS alcohol,
    EXISTS (FROM damages WHERE crash_id = u.crash_id) AS property_damage
FROM (SELECT DISTINCT * FROM units) AS u
