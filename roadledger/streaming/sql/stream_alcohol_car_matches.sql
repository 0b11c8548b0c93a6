SELECT
    crash_id,
    unit_nbr,
    prsn_nbr,
    drvr_zip,
    p.report_ts AS person_report_ts,
    veh_make_id,
    u.report_ts AS unit_report_ts
FROM persons AS p
JOIN (SELECT DISTINCT * FROM units) AS u USING (crash_id, unit_nbr)
WHERE prsn_alc_rslt_id = 'Positive' AND drvr_zip IS NOT NULL AND contains(veh_body_styl_id, 'CAR')
    AND p.report_ts BETWEEN u.report_ts - INTERVAL 720 HOUR AND u.report_ts + INTERVAL 720 HOUR
