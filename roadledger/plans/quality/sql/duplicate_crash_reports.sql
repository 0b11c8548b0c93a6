SELECT
    a.crash_id AS crash_a,
    b.crash_id AS crash_b,
    count(DISTINCT vin) AS shared_vehicles,
    min(abs(epoch_us(a.crash_ts) - epoch_us(b.crash_ts))) // 1000000 AS gap_seconds
FROM units AS a
JOIN units AS b USING (vin)
WHERE length(vin) = 17 AND a.crash_id < b.crash_id AND abs(epoch_us(a.crash_ts) - epoch_us(b.crash_ts)) <= 3600000000
GROUP BY a.crash_id, b.crash_id
