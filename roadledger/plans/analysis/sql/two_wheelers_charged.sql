SELECT
    veh_make_id,
    count(DISTINCT (crash_id, unit_nbr)) AS motorcycles,
    count(DISTINCT (crash_id, unit_nbr)) FILTER (booked) AS charged,
    count(DISTINCT vin) FILTER (booked AND length(vin) = 17) AS charged_vins,
    charged / motorcycles AS charged_share
FROM (SELECT *, EXISTS (FROM charges WHERE crash_id = u.crash_id AND unit_nbr = u.unit_nbr) AS booked FROM units AS u)
WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND veh_body_styl_id = 'MOTORCYCLE'
GROUP BY veh_make_id
