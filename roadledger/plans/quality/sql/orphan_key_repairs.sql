WITH keys AS (
    SELECT 'units' AS table_name, crash_id, unit_nbr FROM units
    UNION ALL SELECT 'persons', crash_id, unit_nbr FROM persons ANTI JOIN units USING (crash_id, unit_nbr)
    UNION ALL SELECT 'restrictions', crash_id, unit_nbr FROM restrictions ANTI JOIN units USING (crash_id, unit_nbr)
    UNION ALL SELECT 'charges', crash_id, unit_nbr FROM charges ANTI JOIN units USING (crash_id, unit_nbr)
),
plain AS (
    SELECT
        *,
        count(*) AS row_count,
        regexp_replace(trim(crash_id, ' '), '^0*([0-9]+)(\.0*)?$', '\1') AS crash,
        regexp_replace(trim(unit_nbr, ' '), '^0*([0-9]+)(\.0*)?$', '\1') AS unit
    FROM keys
    GROUP BY ALL
)
SELECT
    orphan.table_name,
    orphan.crash_id,
    orphan.unit_nbr,
    orphan.row_count,
    min(vehicle.crash_id) AS repaired_crash_id,
    min(vehicle.unit_nbr) AS repaired_unit_nbr
FROM plain AS orphan
JOIN plain AS vehicle USING (crash, unit)
WHERE orphan.table_name <> 'units' AND vehicle.table_name = 'units'
GROUP BY ALL
HAVING count(*) = 1
