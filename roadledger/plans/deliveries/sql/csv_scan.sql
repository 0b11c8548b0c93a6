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
)
SELECT
    delivery_id,
    line_no,
    status,
    nullif(fields[list_position(names, 'CRASH_ID')], '') AS crash_id,
    nullif(fields[list_position(names, 'UNIT_NBR')], '') AS unit_nbr,
    nullif(fields[list_position(names, 'VIN')], '') AS vin,
    nullif(fields[list_position(names, 'VEH_BODY_STYL_ID')], '') AS veh_body_styl_id,
    nullif(fields[list_position(names, 'VEH_MAKE_ID')], '') AS veh_make_id,
    nullif(fields[list_position(names, 'VEH_COLOR_ID')], '') AS veh_color_id,
    nullif(fields[list_position(names, 'VEH_LIC_STATE_ID')], '') AS veh_lic_state_id,
    nullif(fields[list_position(names, 'FIN_RESP_TYPE_ID')], '') AS fin_resp_type_id,
    nullif(fields[list_position(names, 'VEH_DMAG_SCL_1_ID')], '') AS veh_dmag_scl_1_id,
    nullif(fields[list_position(names, 'VEH_DMAG_SCL_2_ID')], '') AS veh_dmag_scl_2_id,
    nullif(fields[list_position(names, 'TOT_INJRY_CNT')], '') AS tot_injry_cnt,
    nullif(fields[list_position(names, 'DEATH_CNT')], '') AS death_cnt
FROM parsed
WHERE file_name = 'Units_use.csv'
