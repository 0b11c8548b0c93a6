SELECT
    veh_body_styl_id,
    prsn_ethnicity_id,
    count(*) AS person_count,
    count(*) / sum(count(*)) OVER (PARTITION BY veh_body_styl_id) AS style_share,
    rank() OVER (PARTITION BY veh_body_styl_id ORDER BY count(*) DESC) AS body_ethnic_rank
FROM (SELECT DISTINCT * FROM units)
JOIN persons USING (crash_id, unit_nbr)
WHERE prsn_ethnicity_id IS NOT NULL
GROUP BY veh_body_styl_id, prsn_ethnicity_id
