WITH advisories AS (
    SELECT zone_id, window_start, window_end, avg(aqi) AS level
    FROM air_in_windows WHERE zone_id IS NOT NULL GROUP BY ALL HAVING level > 150
), marked AS (
    SELECT *, window_start - INTERVAL 5 MINUTE
              > lag(window_start) OVER (PARTITION BY zone_id ORDER BY window_start) AS after_gap
    FROM advisories
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY zone_id ORDER BY window_start) AS n
    FROM marked
)
SELECT zone_id, min(window_start) AS started_at, max(window_end) AS ended_at, count(*) AS windows,
       count(*) FILTER (level > 200) AS critical_windows, max(level) AS peak_avg_aqi
FROM numbered GROUP BY zone_id, n
