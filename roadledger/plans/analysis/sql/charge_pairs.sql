WITH worded AS (
    SELECT DISTINCT
        (crash_id, unit_nbr) AS unit,
        translate(
            trim(regexp_replace(charge, ' +', ' ', 'g'), ' '),
            'abcdefghijklmnopqrstuvwxyz',
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS wording
    FROM charges
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND wording NOT IN ('', 'NA')
),
counted AS (SELECT *, count(*) OVER (PARTITION BY wording) AS unit_count FROM worded)
SELECT
    a.wording AS charge_a,
    b.wording AS charge_b,
    count(*) AS pair_units,
    a.unit_count AS units_a,
    b.unit_count AS units_b,
    count(*) * (SELECT count(DISTINCT unit) FROM worded) / (a.unit_count * b.unit_count) AS lift
FROM counted AS a
JOIN counted AS b ON a.unit = b.unit AND a.wording < b.wording
GROUP BY a.wording, b.wording, a.unit_count, b.unit_count
HAVING count(*) >= 2
