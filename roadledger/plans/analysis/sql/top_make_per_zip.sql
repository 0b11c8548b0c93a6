SELECT
    drvr_zip,
    veh_make_id,
    count(DISTINCT (crash_id, unit_nbr)) AS unit_count,
    unit_count / sum(unit_count) OVER (PARTITION BY drvr_zip) AS make_share
FROM persons
JOIN units USING (crash_id, unit_nbr)
WHERE drvr_zip IS NOT NULL AND veh_make_id <> 'NA'
GROUP BY drvr_zip, veh_make_id
QUALIFY unit_count = max(unit_count) OVER (PARTITION BY drvr_zip)
