WITH RECURSIVE congested AS (
    SELECT *, row_number() OVER (ORDER BY start, cell_lat, cell_lon) AS n
    FROM (SELECT date_trunc('minute', ts) AS start, cell_lat, cell_lon FROM bus
          WHERE in_city AND ts IS NOT NULL GROUP BY ALL HAVING avg(speed_kmh) < 10)
), touching AS MATERIALIZED (
    SELECT a.n AS one, b.n AS other FROM congested a JOIN congested b
      ON b.start BETWEEN a.start - INTERVAL 1 MINUTE AND a.start + INTERVAL 1 MINUTE
     AND abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1
), reach AS (
    SELECT one, other FROM touching
    UNION SELECT r.one, t.other FROM reach r JOIN touching t ON r.other = t.one
)
SELECT min(start) AS first_minute, arg_min(cell_lat, n)::int AS cell_lat,
       arg_min(cell_lon, n)::int AS cell_lon, max(start) AS last_minute, count(*) AS cell_minutes,
       count(DISTINCT (cell_lat, cell_lon)) AS cells
FROM congested JOIN (SELECT one AS n, min(other) AS root FROM reach GROUP BY ALL) USING (n)
GROUP BY root
