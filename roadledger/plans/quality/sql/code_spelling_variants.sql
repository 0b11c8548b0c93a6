WITH cells AS (
    SELECT column_name, spelling
    FROM units UNPIVOT (spelling FOR column_name IN (veh_body_styl_id, veh_make_id, veh_color_id, veh_lic_state_id))
    UNION ALL
    SELECT column_name, spelling
    FROM persons
    UNPIVOT (spelling FOR column_name IN (prsn_injry_sev_id, prsn_gndr_id, prsn_ethnicity_id, prsn_alc_rslt_id))
),
counted AS (
    SELECT
        column_name,
        spelling,
        count(*) AS spelling_rows,
        translate(
            trim(regexp_replace(spelling, ' +', ' ', 'g'), ' '),
            'abcdefghijklmnopqrstuvwxyz',
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS standard
    FROM cells
    GROUP BY column_name, spelling
)
SELECT
    column_name,
    spelling,
    spelling_rows,
    first_value(spelling) OVER alike AS usual_spelling,
    first_value(spelling_rows) OVER alike AS usual_rows
FROM counted
WINDOW alike AS (PARTITION BY column_name, standard ORDER BY spelling_rows DESC, spelling)
QUALIFY spelling <> usual_spelling
