WITH RECURSIVE alerts AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY arrived_at, rec_id) AS n
    FROM air WHERE aqi > 300 AND zone_id IS NOT NULL
), sent AS (
    SELECT zone_id, n, arrived_at AS sent_at, 0::bigint AS suppressed_before FROM alerts WHERE n = 1
    UNION ALL
    SELECT a.zone_id, min(a.n), min(a.arrived_at), min(a.n - s.n - 1)
    FROM sent s JOIN alerts a
      ON a.zone_id = s.zone_id AND a.arrived_at >= s.sent_at + INTERVAL 30 MINUTE
    GROUP BY a.zone_id
)
SELECT rec_id, zone_id, sensor_id, aqi, arrived_at, suppressed_before
FROM sent JOIN alerts USING (zone_id, n)
