SELECT count(*) AS unit_count, 'Two wheelers booked for crashes: ' || count(*) AS sentence
FROM (SELECT DISTINCT * FROM units)
WHERE veh_body_styl_id = 'MOTORCYCLE'
