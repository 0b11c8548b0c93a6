WITH RECURSIVE
links AS (SELECT DISTINCT crash_id, vin FROM units WHERE crash_id IS NOT NULL AND length(vin) = 17),
neighbours AS (
    SELECT DISTINCT a.crash_id, b.crash_id AS other_id
    FROM links AS a
    JOIN links AS b ON a.vin = b.vin AND a.crash_id <> b.crash_id
),
labels (crash_id, group_id) USING KEY (crash_id) AS (
    SELECT DISTINCT crash_id, crash_id FROM units WHERE crash_id IS NOT NULL
    UNION ALL
    SELECT other_id, min(changed.group_id)
    FROM labels AS changed
    JOIN neighbours USING (crash_id)
    JOIN recurring.labels AS known ON known.crash_id = other_id
    WHERE changed.group_id < known.group_id
    GROUP BY other_id
)
SELECT crash_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_crashes
FROM labels
