SELECT
    drvr_zip,
    count(DISTINCT crash_id) AS all_crashes,
    count(DISTINCT crash_id) FILTER (prsn_alc_rslt_id = 'Positive') AS alcohol_crashes,
    alcohol_crashes / all_crashes AS alcohol_share,
    rank() OVER (ORDER BY alcohol_crashes DESC) AS zip_rank
FROM persons
SEMI JOIN (FROM units WHERE contains(veh_body_styl_id, 'CAR')) USING (crash_id, unit_nbr)
WHERE drvr_zip IS NOT NULL
GROUP BY drvr_zip
