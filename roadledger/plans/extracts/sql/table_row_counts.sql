SELECT 'persons' AS table_name, count(*) AS row_count FROM persons
UNION ALL SELECT 'units', count(*) FROM units
UNION ALL SELECT 'damages', count(*) FROM damages
UNION ALL SELECT 'restrictions', count(*) FROM restrictions
UNION ALL SELECT 'charges', count(*) FROM charges
