WITH RECURSIVE placed AS (
    SELECT *, row_number() OVER (ORDER BY arrived_at, rec_id) AS n
    FROM bus WHERE cell_name IS NOT NULL AND speed_kmh IS NOT NULL
), instants AS (
    SELECT arrived_at, min(n) AS n FROM placed GROUP BY ALL
), closers AS MATERIALIZED (
    SELECT a.arrived_at AS opened_at, b.arrived_at AS closed_at, b.n
    FROM instants a ASOF JOIN instants b ON a.arrived_at + INTERVAL 60 SECOND <= b.arrived_at
), chain AS (
    SELECT opened_at, closed_at, 0::bigint AS after_n, n AS last_n
    FROM closers WHERE opened_at = (SELECT min(arrived_at) FROM placed)
    UNION ALL
    SELECT c.opened_at, c.closed_at, w.last_n, c.n
    FROM chain w JOIN closers c ON c.opened_at = w.closed_at
)
SELECT opened_at, closed_at, cell_name AS zone_id, avg(speed_kmh) AS avg_speed,
       count(*) AS positions
FROM placed JOIN chain ON n > after_n AND n <= last_n
GROUP BY ALL HAVING avg_speed < 10
