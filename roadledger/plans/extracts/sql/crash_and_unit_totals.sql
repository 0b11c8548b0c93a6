SELECT
    (SELECT count(*) FROM (SELECT DISTINCT crash_id FROM units)) AS crash_count,
    (SELECT count(*) FROM (SELECT DISTINCT crash_id, unit_nbr FROM units)) AS unit_count
