SELECT
    prsn_gndr_id,
    veh_lic_state_id,
    count(*) AS crash_count,
    rank() OVER (PARTITION BY prsn_gndr_id ORDER BY count(*) DESC) AS state_rank
FROM (SELECT DISTINCT crash_id, prsn_gndr_id FROM persons)
JOIN (SELECT DISTINCT crash_id, veh_lic_state_id FROM units) USING (crash_id)
GROUP BY prsn_gndr_id, veh_lic_state_id
