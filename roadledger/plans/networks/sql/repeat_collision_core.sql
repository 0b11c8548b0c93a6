WITH RECURSIVE
links AS (SELECT DISTINCT crash_id, vin FROM units WHERE crash_id IS NOT NULL AND length(vin) = 17),
peeled (pass, crash_id, vin, links_before) AS (
    SELECT 0, crash_id, vin, -1::BIGINT FROM links
    UNION ALL
    SELECT pass + 1, crash_id, vin, count(*) OVER ()
    FROM peeled
    QUALIFY count(*) OVER () <> links_before
        AND count(*) OVER (PARTITION BY vin) > 1
        AND count(*) OVER (PARTITION BY crash_id) > 1
),
core AS (FROM peeled QUALIFY count(*) OVER (PARTITION BY pass) = links_before)
SELECT vin, count(*) AS core_crashes, (SELECT count(*) FROM links WHERE vin = core.vin) AS all_crashes
FROM core
GROUP BY vin
