WITH RECURSIVE placed AS (
    SELECT *, (ts < lag(ts) OVER track + INTERVAL 120 SECOND) IS TRUE AS unbroken,
           lag(cell_name) OVER track AS cell_before
    FROM bus WHERE in_city AND ts IS NOT NULL AND bus_id IS NOT NULL
    WINDOW track AS (PARTITION BY bus_id ORDER BY ts, rec_id)
), visits AS (
    SELECT cell_lat, cell_lon, unbroken, lag(cell_lat) OVER track AS from_lat,
           lag(cell_lon) OVER track AS from_lon,
           (epoch_us(ts) - epoch_us(lag(ts) OVER track)) / 1e6 AS hop_sec
    FROM placed WHERE NOT unbroken OR cell_before <> cell_name
    WINDOW track AS (PARTITION BY bus_id ORDER BY ts, rec_id)
), links AS MATERIALIZED (
    SELECT from_lat, from_lon, cell_lat AS to_lat, cell_lon AS to_lon, avg(hop_sec) AS cost
    FROM visits
    WHERE unbroken AND abs(cell_lat - from_lat) <= 1 AND abs(cell_lon - from_lon) <= 1
    GROUP BY ALL
), best(cell_lat, cell_lon, travel_sec) USING KEY (cell_lat, cell_lon) AS (
    (SELECT cell_lat, cell_lon, 0::double FROM placed
     GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2 LIMIT 1)
    UNION
    (SELECT to_lat, to_lon, min(best.travel_sec + cost)
     FROM best JOIN links ON (from_lat, from_lon) = (best.cell_lat, best.cell_lon)
     LEFT JOIN recurring.best known ON (known.cell_lat, known.cell_lon) = (to_lat, to_lon)
     WHERE (best.travel_sec + cost >= known.travel_sec) IS NOT TRUE
     GROUP BY 1, 2)
)
SELECT cell_lat::int AS cell_lat, cell_lon::int AS cell_lon, travel_sec FROM best
