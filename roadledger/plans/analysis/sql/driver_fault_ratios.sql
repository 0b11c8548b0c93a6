WITH drivers AS (
    SELECT crash_id, unit_nbr, any_value(prsn_age) AS age, any_value(prsn_gndr_id) AS gender, true AS has_driver
    FROM (SELECT DISTINCT crash_id, unit_nbr, prsn_age, prsn_gndr_id FROM persons WHERE prsn_nbr = '1')
    GROUP BY crash_id, unit_nbr HAVING count(*) = 1
), charged AS (
    SELECT DISTINCT crash_id, unit_nbr, true AS is_charged
    FROM charges WHERE charge <> 'NA' AND NOT starts_with(charge, 'NOTHING CHARGED')
), parties AS (
    SELECT *
    FROM (SELECT DISTINCT crash_id, unit_nbr FROM units WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL)
    LEFT JOIN drivers USING (crash_id, unit_nbr)
    LEFT JOIN charged USING (crash_id, unit_nbr)
    WINDOW crash AS (PARTITION BY crash_id)
    QUALIFY count(*) OVER crash = 2 AND count(has_driver) OVER crash = 2 AND count(is_charged) OVER crash = 1
)
SELECT
    CASE WHEN regexp_full_match(age, '[0-9]{1,2}') THEN age::INTEGER // 10 * 10 END AS age_band,
    gender AS prsn_gndr_id,
    count(is_charged) AS charged_drivers,
    count(*) - count(is_charged) AS uncharged_drivers,
    count(is_charged) / nullif(count(*) - count(is_charged), 0) AS fault_ratio
FROM parties GROUP BY age_band, gender
