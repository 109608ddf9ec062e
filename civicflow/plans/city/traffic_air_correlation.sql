WITH waits AS (
    SELECT zone_id, date_trunc('hour', ts) AS hour_start, avg(avg_wait_sec) AS wait
    FROM signals WHERE avg_wait_sec IS NOT NULL GROUP BY ALL
), levels AS (
    SELECT zone_id, date_trunc('hour', ts) AS hour_start, avg(aqi) AS level
    FROM air WHERE aqi BETWEEN 0 AND 500 GROUP BY ALL
)
SELECT zone_id, date_diff('hour', w.hour_start, l.hour_start)::int AS lag_hours, count(*) AS pairs,
       CASE WHEN count(*) >= 3 AND count(DISTINCT wait) > 1 AND count(DISTINCT level) > 1
            THEN corr(wait, level) END AS correlation
FROM waits w JOIN levels l USING (zone_id)
WHERE l.hour_start BETWEEN w.hour_start AND w.hour_start + INTERVAL 2 HOUR
GROUP BY 1, 2
