WITH sensor_hours AS (
    SELECT sensor_id, zone_id, date_trunc('hour', ts) AS hour_start, avg(pm25) AS level
    FROM air WHERE pm25 > 0 GROUP BY ALL
), ratios AS (
    SELECT own.sensor_id, zone_id, hour_start, min(own.level) / avg(peer.level) AS ratio
    FROM sensor_hours own JOIN sensor_hours peer USING (zone_id, hour_start)
    WHERE own.sensor_id <> peer.sensor_id GROUP BY ALL
)
SELECT sensor_id, zone_id, count(*) AS hours_compared, median(ratio) AS median_ratio
FROM ratios GROUP BY ALL
