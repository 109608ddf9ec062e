WITH plans AS (
    SELECT min(trip_id) AS trip_id, route_id, bus_id, terminal, terminal_lat, terminal_lon,
           make_timestamp(epoch_us(scheduled_departure)) AS leaves,
           make_timestamp(epoch_us(scheduled_arrival)) AS due,
           coalesce(route_id IS NOT NULL AND bus_id IS NOT NULL
                    AND scheduled_departure < scheduled_arrival
                    AND terminal_lat BETWEEN 18 AND 19 AND terminal_lon BETWEEN 73 AND 74,
                    false) AS usable
    FROM trip_schedule GROUP BY ALL
), turns AS (
    SELECT *, lead(leaves) OVER (PARTITION BY bus_id, route_id, terminal_lat, terminal_lon
                                 ORDER BY leaves, trip_id) AS next_leaves
    FROM plans WHERE usable
), distances AS (
    SELECT trip_id, leaves, next_leaves, due, ts, rec_id,
           2 * 6371000 * asin(sqrt(pow(sin(radians(terminal_lat - lat) / 2), 2)
               + cos(radians(lat)) * cos(radians(terminal_lat))
               * pow(sin(radians(terminal_lon - lon) / 2), 2))) AS metres
    FROM turns JOIN bus USING (bus_id, route_id)
    WHERE ts IS NOT NULL AND lat BETWEEN 18 AND 19 AND lon BETWEEN 73 AND 74
), steps AS (
    SELECT *, lag(metres) OVER track AS metres_before, lag(ts) OVER track AS ts_before
    FROM distances WHERE metres <= 100 OR metres >= 300
    WINDOW track AS (PARTITION BY trip_id ORDER BY ts, rec_id)
), served AS (
    SELECT trip_id, min(ts) AS reached_at FROM steps
    WHERE metres <= 100 AND metres_before >= 300 AND ts <= due + INTERVAL 3 HOUR
      AND ts_before >= leaves AND coalesce(ts_before < next_leaves, true)
    GROUP BY ALL
)
SELECT trip_id, route_id, bus_id, plans.terminal, due AS scheduled_arrival, reached_at,
       (epoch_us(reached_at) - epoch_us(due)) / 1e6 AS delay_sec,
       CASE WHEN NOT usable THEN 'UNUSABLE' WHEN reached_at IS NULL THEN 'UNSERVED'
            WHEN delay_sec > 300 THEN 'LATE' WHEN delay_sec < -300 THEN 'EARLY' ELSE 'ON_TIME'
       END AS status,
       route_name
FROM plans LEFT JOIN served USING (trip_id) LEFT JOIN schedule USING (route_id)
