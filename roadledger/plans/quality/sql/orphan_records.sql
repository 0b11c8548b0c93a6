WITH orphans AS (
    SELECT 'persons' AS table_name, crash_id, unit_nbr FROM persons ANTI JOIN units USING (crash_id, unit_nbr)
    UNION ALL SELECT 'restrictions', crash_id, unit_nbr FROM restrictions ANTI JOIN units USING (crash_id, unit_nbr)
    UNION ALL SELECT 'charges', crash_id, unit_nbr FROM charges ANTI JOIN units USING (crash_id, unit_nbr)
    UNION ALL SELECT 'damages', crash_id, NULL FROM damages ANTI JOIN units USING (crash_id)
)
SELECT
    table_name,
    crash_id,
    unit_nbr,
    CASE
        WHEN crash_id IS NULL OR (unit_nbr IS NULL AND table_name <> 'damages') THEN 'null_key'
        WHEN crash_id IN (SELECT crash_id FROM units) THEN 'no_unit'
        ELSE 'no_crash'
    END AS reason,
    count(*) AS row_count
FROM orphans
GROUP BY table_name, crash_id, unit_nbr
