WITH filings AS (
    SELECT
        nullif(columns('body_styl|make|mod_id|color|lic_state|fin_resp'), 'NA'),
        (regexp_matches(veh_dmag_scl_1_id, '[5-9]') OR regexp_matches(veh_dmag_scl_2_id, '[5-9]')) AS severe
    FROM (SELECT DISTINCT * FROM units)
)
SELECT
    veh_body_styl_id,
    veh_make_id,
    veh_mod_id,
    veh_color_id,
    veh_lic_state_id,
    fin_resp_type_id,
    list_count([veh_body_styl_id, veh_make_id, veh_mod_id, veh_color_id, veh_lic_state_id, fin_resp_type_id])::INTEGER
        AS trait_count,
    count(*) AS unit_rows,
    count(*) FILTER (severe) AS severe_rows
FROM filings
GROUP BY CUBE (veh_body_styl_id, veh_make_id, veh_mod_id, veh_color_id, veh_lic_state_id, fin_resp_type_id)
HAVING count(*) * 100 >= (SELECT count(*) FROM filings)
    AND trait_count > 0
    AND 6 - trait_count = bit_count(
        grouping(veh_body_styl_id, veh_make_id, veh_mod_id, veh_color_id, veh_lic_state_id, fin_resp_type_id)
    )
