WITH RECURSIVE places AS (
    SELECT route_id, bus_id, date_trunc('minute', ts) AS window_start, rec_id, lat, lon FROM bus
    WHERE in_city AND ts IS NOT NULL AND bus_id IS NOT NULL AND route_id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY route_id, bus_id, window_start ORDER BY ts DESC, rec_id DESC) = 1
), linked AS MATERIALIZED (
    SELECT a.rec_id AS one, b.rec_id AS other
    FROM places a JOIN places b USING (route_id, window_start)
    WHERE 2 * 6371000 * asin(sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat))
        * pow(sin(radians(b.lon - a.lon) / 2), 2))) <= 200
), reach AS (
    SELECT one, other FROM linked
    UNION SELECT r.one, l.other FROM reach r JOIN linked l ON r.other = l.one
)
SELECT route_id, window_start, min(bus_id) AS platoon_id, count(*) AS buses
FROM places JOIN (SELECT one AS rec_id, min(other) AS root FROM reach GROUP BY ALL) USING (rec_id)
GROUP BY route_id, window_start, root HAVING buses > 1
