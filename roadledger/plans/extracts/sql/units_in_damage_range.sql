WITH rated AS (
    SELECT *, regexp_extract(veh_dmag_scl_1_id, '[0-9]+') AS run_1, regexp_extract(veh_dmag_scl_2_id, '[0-9]+') AS run_2
    FROM units
)
SELECT
    crash_id,
    unit_nbr,
    veh_dmag_scl_1_id,
    veh_dmag_scl_2_id,
    greatest(
        CASE WHEN length(run_1) BETWEEN 1 AND 9 THEN run_1::INTEGER END,
        CASE WHEN length(run_2) BETWEEN 1 AND 9 THEN run_2::INTEGER END
    ) AS damage_level
FROM rated
WHERE damage_level BETWEEN 5 AND 9
