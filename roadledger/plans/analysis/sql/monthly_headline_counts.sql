WITH filings AS (SELECT DISTINCT * FROM units),
crashes AS (
    SELECT
        (SELECT date_trunc('month', min(crash_ts))::DATE FROM filings WHERE crash_id = c.crash_id) AS crash_month,
        EXISTS (
            FROM persons WHERE crash_id = c.crash_id AND prsn_injry_sev_id = 'KILLED' AND prsn_gndr_id = 'MALE'
        ) AS male_killed,
        EXISTS (FROM persons WHERE crash_id = c.crash_id AND prsn_gndr_id = 'FEMALE') AS female,
        (SELECT count(*) FROM filings WHERE crash_id = c.crash_id AND veh_body_styl_id = 'MOTORCYCLE') AS motorcycles,
        NOT EXISTS (FROM damages WHERE crash_id = c.crash_id) AND EXISTS (
            FROM filings
            WHERE crash_id = c.crash_id AND contains(veh_body_styl_id, 'CAR') AND fin_resp_type_id <> 'NA'
                AND (regexp_matches(veh_dmag_scl_1_id, '[5-9]') OR regexp_matches(veh_dmag_scl_2_id, '[5-9]'))
        ) AS insured_severe
    FROM (SELECT crash_id FROM units UNION SELECT crash_id FROM persons) AS c
    WHERE c.crash_id IS NOT NULL
)
SELECT
    crash_month,
    count(*) AS crashes,
    count(*) FILTER (male_killed) AS male_fatality_crashes,
    count(*) FILTER (female) AS female_crashes,
    sum(motorcycles)::BIGINT AS two_wheelers,
    count(*) FILTER (insured_severe) AS insured_severe_crashes
FROM crashes
GROUP BY crash_month
