SELECT
    veh_body_styl_id,
    prsn_ethnicity_id,
    count(prsn_ethnicity_id) AS person_count,
    rank() OVER (PARTITION BY veh_body_styl_id ORDER BY count(prsn_ethnicity_id) DESC) AS body_ethnic_rank
FROM (SELECT DISTINCT * FROM units)
LEFT JOIN persons USING (crash_id, unit_nbr)
GROUP BY veh_body_styl_id, prsn_ethnicity_id
QUALIFY body_ethnic_rank = 1
