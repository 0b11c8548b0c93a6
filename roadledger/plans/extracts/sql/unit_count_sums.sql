SELECT crash_id, unit_nbr, tot_injry_cnt, death_cnt, CASE WHEN isfinite(total) THEN total END AS count_sum
FROM (SELECT *, try_cast(tot_injry_cnt AS DOUBLE) + try_cast(death_cnt AS DOUBLE) AS total FROM units)
