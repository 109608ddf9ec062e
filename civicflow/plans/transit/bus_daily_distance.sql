WITH fixes AS (
    SELECT * FROM bus WHERE in_city AND ts IS NOT NULL AND bus_id IS NOT NULL
    QUALIFY rec_id = min(rec_id) OVER (PARTITION BY bus_id, ts)
), driven AS (
    SELECT bus_id, ts, (epoch_us(ts) - epoch_us(lag(ts) OVER track)) / 1e6 AS gap,
           2 * 6371000 * asin(sqrt(
               pow(sin(radians(lat - lag(lat) OVER track) / 2), 2)
               + cos(radians(lat)) * cos(radians(lag(lat) OVER track))
               * pow(sin(radians(lon - lag(lon) OVER track) / 2), 2))) AS metres
    FROM fixes WINDOW track AS (PARTITION BY bus_id ORDER BY ts)
)
SELECT bus_id, ts::date AS service_date, count(*) AS legs,
       count(*) FILTER (metres / gap * 3.6 > 120) AS jumps,
       coalesce(sum(metres) FILTER (metres / gap * 3.6 <= 120), 0) AS distance_m
FROM driven WHERE gap < 120 GROUP BY ALL
