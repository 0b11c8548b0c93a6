SELECT
    count(*) AS crash_count,
    'Count of Distinct Crash IDs where No Damaged Property was observed and Damage Level is above 4 and car'
        || chr(10) || '    avails Insurance:' || count(*) AS sentence
FROM (
    SELECT DISTINCT crash_id
    FROM units
    ANTI JOIN damages USING (crash_id)
    WHERE contains(veh_body_styl_id, 'CAR') AND fin_resp_type_id <> 'NA'
        AND (regexp_matches(veh_dmag_scl_1_id, '[5-9]') OR regexp_matches(veh_dmag_scl_2_id, '[5-9]'))
)
