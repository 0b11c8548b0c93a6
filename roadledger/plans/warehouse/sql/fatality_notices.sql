SELECT
    'Crash ' || coalesce(regexp_replace(crash_id, '[\r\n]', ' ', 'g'), 'null') || ': ' || count(*) || ' killed, '
        || count(*) FILTER (prsn_gndr_id = 'MALE') || ' male.' AS line_text
FROM persons
WHERE prsn_injry_sev_id = 'KILLED'
GROUP BY crash_id
