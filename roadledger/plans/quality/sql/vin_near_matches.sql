WITH vehicles AS (
    SELECT vin, count(DISTINCT crash_id) AS crashes, list(DISTINCT veh_make_id) FILTER (veh_make_id <> 'NA') AS makes
    FROM units
    WHERE length(vin) = 17
    GROUP BY vin
),
masked AS (
    SELECT *, left(vin, place - 1) AS head, right(vin, 17 - place) AS tail
    FROM (SELECT *, unnest(range(1, 18)) AS place FROM vehicles)
)
SELECT
    a.vin AS vin_a,
    b.vin AS vin_b,
    a.crashes AS crashes_a,
    b.crashes AS crashes_b,
    list_has_any(a.makes, b.makes) IS TRUE AS same_make
FROM masked AS a
JOIN masked AS b USING (head, tail)
WHERE a.vin < b.vin
