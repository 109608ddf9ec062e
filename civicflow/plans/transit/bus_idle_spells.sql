WITH marked AS (
    SELECT *, coalesce(speed_kmh, 0) <= 0 AS idle,
           (coalesce(lag(speed_kmh) OVER track, 0) <= 0
            AND ts < lag(ts) OVER track + INTERVAL 120 SECOND) IS NOT TRUE AS opens
    FROM bus WHERE ts IS NOT NULL AND bus_id IS NOT NULL
    WINDOW track AS (PARTITION BY bus_id ORDER BY ts, rec_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY bus_id ORDER BY ts, rec_id) AS spell
    FROM marked WHERE idle
)
SELECT bus_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS positions,
       first(route_id ORDER BY ts, rec_id) AS route_id, first(lat ORDER BY ts, rec_id) AS lat,
       first(lon ORDER BY ts, rec_id) AS lon
FROM numbered GROUP BY bus_id, spell HAVING ended_at >= started_at + INTERVAL 120 SECOND
