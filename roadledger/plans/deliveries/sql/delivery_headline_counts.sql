WITH lines AS (
    SELECT
        *,
        line_no = min(line_no) OVER (PARTITION BY delivery_id, file_name) AS is_header,
        if(is_header, upper(regexp_replace(line_text, '^\x{FEFF}', '')), line_text) || ',' AS text,
        CASE WHEN regexp_full_match(text, '(("[^"]*"|[^",]*),)+')
            THEN [trim(field, '"') FOR field IN regexp_extract_all(text, '("[^"]*"|[^",]*),', 1)]
        END AS parts
    FROM csv_lines
    WHERE trim(line_text, ' ') <> ''
),
headers AS (SELECT delivery_id, file_name, parts AS names FROM lines WHERE is_header),
parsed AS (
    SELECT
        delivery_id,
        file_name,
        line_no,
        names,
        CASE WHEN names IS NOT NULL THEN parts END AS fields,
        CASE
            WHEN fields IS NULL THEN 'bad_quotes'
            WHEN len(fields) < len(names) THEN 'short'
            WHEN len(fields) > len(names) THEN 'long'
            ELSE 'ok'
        END AS status
    FROM lines
    JOIN headers USING (delivery_id, file_name)
    WHERE NOT is_header
),
expected (file_name, required) AS (
    VALUES
        ('Primary_Person_use.csv', [
            'CRASH_ID', 'UNIT_NBR', 'PRSN_INJRY_SEV_ID', 'PRSN_GNDR_ID', 'PRSN_ETHNICITY_ID', 'PRSN_ALC_RSLT_ID',
            'DRVR_ZIP'
        ]),
        ('Units_use.csv', [
            'CRASH_ID', 'UNIT_NBR', 'VEH_BODY_STYL_ID', 'VEH_MAKE_ID', 'VEH_COLOR_ID', 'VEH_LIC_STATE_ID',
            'FIN_RESP_TYPE_ID', 'VEH_DMAG_SCL_1_ID', 'VEH_DMAG_SCL_2_ID', 'TOT_INJRY_CNT', 'DEATH_CNT'
        ]),
        ('Damages_use.csv', ['CRASH_ID']),
        ('Restrict_use.csv', ['CRASH_ID', 'UNIT_NBR', 'DRVR_LIC_RESTRIC_ID']),
        ('Charges_use.csv', ['CRASH_ID', 'UNIT_NBR', 'CHARGE'])
),
checks AS (
    SELECT
        delivery_id,
        file_name,
        file_name IN delivered AS file_present,
        array_to_string(list_sort([name FOR name IN required IF NOT list_contains(coalesce(names, []), name)]), ',')
            AS missing_columns,
        bool_and(missing_columns = '') OVER (PARTITION BY delivery_id) AS accepted
    FROM (
        SELECT delivery_id, delivered, unnest((SELECT list(expected) FROM expected), max_depth := 2)
        FROM (SELECT delivery_id, list(DISTINCT file_name) AS delivered FROM csv_lines GROUP BY delivery_id)
    )
    LEFT JOIN headers USING (delivery_id, file_name)
),
records AS (
    SELECT
        delivery_id,
        file_name,
        list_transform(names, lambda name: nullif(fields[list_position(names, name)], '')) AS whole_row,
        nullif(fields[list_position(names, 'CRASH_ID')], '') AS crash_id,
        nullif(fields[list_position(names, 'PRSN_INJRY_SEV_ID')], '') AS prsn_injry_sev_id,
        nullif(fields[list_position(names, 'PRSN_GNDR_ID')], '') AS prsn_gndr_id,
        nullif(fields[list_position(names, 'VEH_BODY_STYL_ID')], '') AS veh_body_styl_id,
        nullif(fields[list_position(names, 'FIN_RESP_TYPE_ID')], '') AS fin_resp_type_id,
        nullif(fields[list_position(names, 'VEH_DMAG_SCL_1_ID')], '') AS veh_dmag_scl_1_id,
        nullif(fields[list_position(names, 'VEH_DMAG_SCL_2_ID')], '') AS veh_dmag_scl_2_id
    FROM parsed
    WHERE status <> 'bad_quotes'
),
fatal AS (
    SELECT DISTINCT delivery_id, crash_id
    FROM records
    WHERE file_name = 'Primary_Person_use.csv' AND prsn_injry_sev_id = 'KILLED' AND prsn_gndr_id = 'MALE'
),
motorcycles AS (
    SELECT DISTINCT delivery_id, whole_row
    FROM records
    WHERE file_name = 'Units_use.csv' AND veh_body_styl_id = 'MOTORCYCLE'
),
severe AS (
    SELECT DISTINCT delivery_id, crash_id
    FROM records
    ANTI JOIN (FROM records WHERE file_name = 'Damages_use.csv') USING (delivery_id, crash_id)
    WHERE file_name = 'Units_use.csv' AND contains(veh_body_styl_id, 'CAR') AND fin_resp_type_id <> 'NA'
        AND (regexp_matches(veh_dmag_scl_1_id, '[5-9]') OR regexp_matches(veh_dmag_scl_2_id, '[5-9]'))
)
SELECT
    delivery_id,
    (SELECT count(*) FROM fatal WHERE fatal.delivery_id = d.delivery_id) AS male_fatality_crashes,
    (SELECT count(*) FROM motorcycles WHERE motorcycles.delivery_id = d.delivery_id) AS two_wheelers,
    (SELECT count(*) FROM severe WHERE severe.delivery_id = d.delivery_id) AS insured_severe_crashes
FROM (SELECT DISTINCT delivery_id FROM checks WHERE accepted) AS d
