SELECT drvr_zip, count(*) AS person_rows, rank() OVER (ORDER BY count(*) DESC) AS zip_rank
FROM persons
GROUP BY drvr_zip
