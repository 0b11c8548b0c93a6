SELECT nullif(regexp_replace(columns(*), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
FROM (SELECT crash_id, unit_nbr, charge FROM charges)
