WITH cells AS (
    SELECT 'persons' AS table_name, *
    FROM persons UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE report_ts))
    UNION ALL BY NAME
    SELECT 'units' AS table_name, *
    FROM units UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (crash_ts, report_ts)))
    UNION ALL BY NAME
    SELECT 'damages' AS table_name, *
    FROM damages UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE report_ts))
    UNION ALL BY NAME
    SELECT 'restrictions' AS table_name, *
    FROM restrictions UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE report_ts))
    UNION ALL BY NAME
    SELECT 'charges' AS table_name, *
    FROM charges UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE report_ts))
),
counted AS (SELECT table_name, column_name, value, count(*) AS n FROM cells GROUP BY ALL)
SELECT
    table_name,
    column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (value = 'NA'), 0)::BIGINT AS na_count,
    count(value) AS distinct_values,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM information_schema.columns
LEFT JOIN counted USING (table_name, column_name)
WHERE table_name IN ('persons', 'units', 'damages', 'restrictions', 'charges') AND data_type = 'VARCHAR'
GROUP BY table_name, column_name
