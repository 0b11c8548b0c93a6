SELECT drvr_zip, count(*) AS person_count, rank() OVER (ORDER BY count(*) DESC) AS zip_rank
FROM persons
JOIN (SELECT DISTINCT * FROM units) USING (crash_id, unit_nbr)
WHERE prsn_alc_rslt_id = 'Positive' AND drvr_zip IS NOT NULL AND contains(veh_body_styl_id, 'CAR')
GROUP BY drvr_zip
QUALIFY zip_rank <= 5
