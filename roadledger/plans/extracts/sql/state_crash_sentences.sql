SELECT
    veh_lic_state_id AS plate_state,
    'Vehicles from ' || coalesce(veh_lic_state_id, 'null') || ' were in ' || count(DISTINCT [crash_id]) || ' crashes.'
        AS sentence
FROM units
GROUP BY veh_lic_state_id
