WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY bus_id, route_id ORDER BY ts) + INTERVAL 10 MINUTE
              AS after_pause
    FROM bus WHERE ts IS NOT NULL AND bus_id IS NOT NULL AND route_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY bus_id, route_id ORDER BY ts) AS trip
    FROM marked
)
SELECT bus_id, route_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS positions,
       avg(speed_kmh) AS avg_speed_kmh, max(occupancy_pct) AS peak_occupancy_pct
FROM numbered GROUP BY bus_id, route_id, trip
