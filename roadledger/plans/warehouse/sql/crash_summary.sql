WITH filings AS (
    SELECT
        *,
        try_cast(trunc(try_cast(tot_injry_cnt AS DOUBLE) + try_cast(death_cnt AS DOUBLE)) AS INTEGER) AS casualties
    FROM (SELECT DISTINCT * FROM units)
),
crashes AS (
    SELECT crash_id FROM units
    UNION SELECT crash_id FROM persons
    UNION SELECT crash_id FROM damages
    UNION SELECT crash_id FROM restrictions
    UNION SELECT crash_id FROM charges
)
SELECT
    c.crash_id,
    (SELECT min(crash_ts) FROM filings WHERE crash_id = c.crash_id) AS crash_ts,
    (SELECT count(DISTINCT unit_nbr) FROM filings WHERE crash_id = c.crash_id) AS unit_count,
    (SELECT sum(casualties)::BIGINT FROM filings WHERE crash_id = c.crash_id) AS casualties,
    (SELECT count(*) FROM persons WHERE crash_id = c.crash_id) AS person_rows,
    (SELECT count(*) FROM persons WHERE crash_id = c.crash_id AND prsn_injry_sev_id = 'KILLED') AS killed_rows,
    (SELECT count(*) FROM charges WHERE crash_id = c.crash_id) AS charge_rows,
    (SELECT count(*) FROM damages WHERE crash_id = c.crash_id) AS damage_rows,
    EXISTS (FROM persons WHERE crash_id = c.crash_id AND prsn_gndr_id = 'FEMALE') AS female,
    EXISTS (FROM persons WHERE crash_id = c.crash_id AND prsn_alc_rslt_id = 'Positive') AS alcohol,
    EXISTS (FROM charges WHERE crash_id = c.crash_id AND contains(charge, 'SPEED')) AS speeding,
    EXISTS (FROM restrictions WHERE crash_id = c.crash_id AND drvr_lic_restric_id = 'UNLICENSED') AS unlicensed
FROM crashes AS c
WHERE c.crash_id IS NOT NULL
