SELECT drvr_zip, count(*) AS person_rows FROM persons GROUP BY drvr_zip
