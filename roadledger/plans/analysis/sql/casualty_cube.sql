WITH filings AS (
    SELECT
        *,
        try_cast(trunc(try_cast(tot_injry_cnt AS DOUBLE) + try_cast(death_cnt AS DOUBLE)) AS INTEGER) AS casualties
    FROM (SELECT DISTINCT * FROM units)
)
SELECT
    grouping(veh_make_id, veh_body_styl_id, veh_lic_state_id)::INTEGER AS rolled_up,
    veh_make_id,
    veh_body_styl_id,
    veh_lic_state_id,
    count(*) AS unit_rows,
    count(DISTINCT crash_id) AS crashes,
    sum(casualties)::BIGINT AS casualty_count
FROM filings
GROUP BY CUBE (veh_make_id, veh_body_styl_id, veh_lic_state_id)
HAVING count(*) > 0
