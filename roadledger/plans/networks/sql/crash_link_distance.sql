WITH RECURSIVE
links AS (SELECT DISTINCT crash_id, vin FROM units WHERE crash_id IS NOT NULL AND length(vin) = 17),
neighbours AS (
    SELECT DISTINCT a.crash_id, b.crash_id AS other_id
    FROM links AS a
    JOIN links AS b ON a.vin = b.vin AND a.crash_id <> b.crash_id
),
reached (crash_id, hops, nearest_flagged) USING KEY (crash_id) AS (
    SELECT DISTINCT crash_id, 0, crash_id
    FROM units
    ANTI JOIN damages USING (crash_id)
    WHERE crash_id IS NOT NULL AND contains(veh_body_styl_id, 'CAR') AND fin_resp_type_id <> 'NA'
        AND (regexp_matches(veh_dmag_scl_1_id, '[5-9]') OR regexp_matches(veh_dmag_scl_2_id, '[5-9]'))
    UNION ALL
    SELECT other_id, min(hops) + 1, min(nearest_flagged)
    FROM reached
    JOIN neighbours USING (crash_id)
    WHERE other_id NOT IN (SELECT crash_id FROM recurring.reached)
    GROUP BY other_id
)
FROM reached
