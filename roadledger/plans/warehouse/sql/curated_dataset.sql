-- Which spelling of a code is the usual one decides no outcome, so codes are only put in one standard form.
WITH filed AS (
    SELECT
        'units' AS table_name, crash_id, unit_nbr,
        [veh_body_styl_id, veh_make_id, veh_color_id, veh_lic_state_id] AS codes,
        [vin, fin_resp_type_id, veh_dmag_scl_1_id, veh_dmag_scl_2_id, tot_injry_cnt, death_cnt, veh_mod_id,
         veh_mod_year, crash_ts::VARCHAR] AS others,
        report_ts
    FROM units
    UNION ALL
    SELECT
        'persons', crash_id, unit_nbr, [prsn_injry_sev_id, prsn_gndr_id, prsn_ethnicity_id, prsn_alc_rslt_id],
        [drvr_zip, prsn_nbr, prsn_age, prsn_rest_id], report_ts
    FROM persons
    UNION ALL SELECT 'restrictions', crash_id, unit_nbr, [], [drvr_lic_restric_id], report_ts FROM restrictions
    UNION ALL SELECT 'charges', crash_id, unit_nbr, [], [charge], report_ts FROM charges
    UNION ALL SELECT 'damages', crash_id, '', [], [damaged_property], report_ts FROM damages
), cleaned AS (
    SELECT * REPLACE (
        regexp_replace(trim(crash_id, ' '), '^0*([0-9]+)(\.0*)?$', '\1') AS crash_id,
        regexp_replace(trim(unit_nbr, ' '), '^0*([0-9]+)(\.0*)?$', '\1') AS unit_nbr,
        [regexp_replace(trim(translate(code, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ' '),
                        ' +', ' ', 'g') FOR code IN codes] AS codes
    )
    FROM filed
), numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY table_name, crash_id, unit_nbr, codes, others, report_ts) AS copy_no,
        dense_rank() OVER (PARTITION BY table_name, crash_id, unit_nbr ORDER BY report_ts, codes, others) AS filing_no,
        bool_or(table_name = 'units' AND unit_nbr IS NOT NULL) OVER (PARTITION BY crash_id) AS has_crash,
        bool_or(table_name = 'units') OVER (PARTITION BY crash_id, unit_nbr) AS has_unit
    FROM cleaned
)
SELECT
    table_name,
    crash_id,
    CASE
        WHEN crash_id IS NULL OR unit_nbr IS NULL THEN 'no_key'
        WHEN NOT if(table_name = 'damages', has_crash, has_unit) THEN 'orphan'
        WHEN copy_no > 1 THEN 'copy'
        WHEN table_name = 'units' AND filing_no > 1 THEN 'superseded'
        ELSE 'kept'
    END AS outcome,
    count(*) AS row_count
FROM numbered GROUP BY ALL
