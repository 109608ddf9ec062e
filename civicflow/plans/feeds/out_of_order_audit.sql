WITH records AS (
    SELECT 'air_quality' AS feed, 10 AS bound, sensor_id AS entity_id, ts, arrived_at, rec_id
    FROM air
    UNION ALL SELECT 'traffic_signals', 15, junction_id, ts, arrived_at, rec_id FROM signals
    UNION ALL SELECT 'bus_gps', 5, route_id, ts, arrived_at, rec_id FROM bus
), lags AS (
    SELECT *, greatest(0, (epoch_us(max(ts) OVER earlier) - epoch_us(ts)) / 1e6) AS lag_sec
    FROM records WHERE ts IS NOT NULL AND entity_id IS NOT NULL
    WINDOW earlier AS (PARTITION BY feed, entity_id ORDER BY arrived_at, rec_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT feed, entity_id, count(*) AS records, count(*) FILTER (lag_sec > 0) AS out_of_order,
       count(*) FILTER (lag_sec > bound) AS beyond_bound, max(lag_sec) AS max_lag_sec
FROM lags GROUP BY ALL
