SELECT
    veh_lic_state_id,
    count(DISTINCT crash_id) AS crash_count,
    coalesce(veh_lic_state_id, 'null') || ' state has highest number of accidents(' || crash_count
        || ') involving females.' AS sentence
FROM units
WHERE crash_id IN (SELECT crash_id FROM persons WHERE prsn_gndr_id = 'FEMALE')
GROUP BY veh_lic_state_id
ORDER BY crash_count DESC, veh_lic_state_id NULLS LAST
LIMIT 1
