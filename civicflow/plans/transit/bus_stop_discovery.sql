WITH RECURSIVE dense AS (
    SELECT *, row_number() OVER (ORDER BY fine_lat, fine_lon, route_id) AS n
    FROM (SELECT route_id, fine_lat, fine_lon, count(*) AS records, sum(lat) AS lats,
                 sum(lon) AS lons
          FROM bus WHERE in_city AND speed_kmh = 0 AND route_id IS NOT NULL
          GROUP BY ALL HAVING records >= 5)
), touching AS MATERIALIZED (
    SELECT a.n AS one, b.n AS other FROM dense a JOIN dense b USING (route_id)
    WHERE abs(a.fine_lat - b.fine_lat) <= 1 AND abs(a.fine_lon - b.fine_lon) <= 1
), reach AS (
    SELECT one, other FROM touching
    UNION SELECT r.one, t.other FROM reach r JOIN touching t ON r.other = t.one
)
SELECT route_id, arg_min(fine_lat, n)::int AS cell_lat, arg_min(fine_lon, n)::int AS cell_lon,
       count(*) AS cells, sum(records)::bigint AS positions, sum(lats) / positions AS centre_lat,
       sum(lons) / positions AS centre_lon
FROM dense JOIN (SELECT one AS n, min(other) AS root FROM reach GROUP BY ALL) USING (n)
GROUP BY route_id, root
