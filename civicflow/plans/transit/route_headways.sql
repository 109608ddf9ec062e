WITH entering AS (
    SELECT * FROM bus
    WHERE in_city AND ts IS NOT NULL AND bus_id IS NOT NULL AND route_id IS NOT NULL
    WINDOW track AS (PARTITION BY route_id, bus_id ORDER BY ts, rec_id)
    QUALIFY (lag(cell_name) OVER track = cell_name
             AND ts < lag(ts) OVER track + INTERVAL 120 SECOND) IS NOT TRUE
), gaps AS (
    SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER cell)) / 1e6 AS gap FROM entering
    WINDOW cell AS (PARTITION BY route_id, cell_name ORDER BY ts, rec_id)
    QUALIFY lag(bus_id) OVER cell <> bus_id AND gap <= 3600
)
SELECT route_id, cell_lat::int AS cell_lat, cell_lon::int AS cell_lon, count(*) AS headways,
       min(gap) AS min_sec, avg(gap) AS mean_sec, max(gap) AS max_sec
FROM gaps GROUP BY ALL
