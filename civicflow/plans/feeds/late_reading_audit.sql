WITH records AS (
    SELECT 'smart_meters' AS feed, 600 AS allowed, rec_id, meter_id AS device_id, ts, arrived_at
    FROM meters
    UNION ALL SELECT 'air_quality', 300, rec_id, sensor_id, ts, arrived_at FROM air
)
SELECT feed, rec_id, device_id, ts AS reading_time,
       (epoch_us(max(ts) OVER earlier) - epoch_us(ts)) / 1e6 AS lag_sec
FROM records
WINDOW earlier AS (PARTITION BY feed ORDER BY arrived_at
                   GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY lag_sec > allowed
