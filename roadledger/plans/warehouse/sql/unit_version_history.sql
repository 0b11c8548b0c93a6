WITH filings AS (
    SELECT crash_id, unit_nbr, report_ts, tot_injry_cnt, death_cnt, fin_resp_type_id
    FROM units
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND report_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY crash_id, unit_nbr, report_ts
        ORDER BY tot_injry_cnt DESC NULLS LAST, death_cnt DESC NULLS LAST, fin_resp_type_id DESC NULLS LAST
    ) = 1
),
changes AS (
    FROM filings
    WINDOW by_time AS (PARTITION BY crash_id, unit_nbr ORDER BY report_ts)
    QUALIFY row_number() OVER by_time = 1
        OR tot_injry_cnt IS DISTINCT FROM lag(tot_injry_cnt) OVER by_time
        OR death_cnt IS DISTINCT FROM lag(death_cnt) OVER by_time
        OR fin_resp_type_id IS DISTINCT FROM lag(fin_resp_type_id) OVER by_time
)
SELECT
    crash_id,
    unit_nbr,
    row_number() OVER by_time AS version_no,
    tot_injry_cnt,
    death_cnt,
    fin_resp_type_id,
    report_ts AS valid_from,
    lead(report_ts) OVER by_time AS valid_to
FROM changes
WINDOW by_time AS (PARTITION BY crash_id, unit_nbr ORDER BY report_ts)
