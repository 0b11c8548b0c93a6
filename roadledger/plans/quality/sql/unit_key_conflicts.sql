WITH conflicts AS (
    SELECT crash_id, unit_nbr, count(*) AS raw_rows, count(DISTINCT u) AS distinct_rows
    FROM units AS u
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
    GROUP BY crash_id, unit_nbr
    HAVING distinct_rows > 1
),
differences AS (
    SELECT crash_id, unit_nbr, column_name
    FROM (SELECT columns(*)::VARCHAR FROM units SEMI JOIN conflicts USING (crash_id, unit_nbr))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (crash_id, unit_nbr)))
    GROUP BY crash_id, unit_nbr, column_name
    HAVING count(DISTINCT [value]) > 1
)
SELECT
    c.*,
    (
        SELECT string_agg(column_name, ',' ORDER BY column_name)
        FROM differences
        WHERE crash_id = c.crash_id AND unit_nbr = c.unit_nbr
    ) AS differing_columns,
    coalesce(people, 0) AS person_rows,
    (distinct_rows - 1) * person_rows AS surplus_pairs
FROM conflicts AS c
LEFT JOIN (SELECT crash_id, unit_nbr, count(*) AS people FROM persons GROUP BY ALL) USING (crash_id, unit_nbr)
