WITH records AS (
    SELECT 'bus_gps' AS feed, 60 AS goal_sec, ts, arrived_at FROM bus
    UNION ALL SELECT 'traffic_signals', 90, ts, arrived_at FROM signals
    UNION ALL SELECT 'air_quality', 120, ts, arrived_at FROM air
)
SELECT feed, date_trunc('hour', arrived_at) AS arrival_hour, goal_sec, count(*) AS records,
       count(*) FILTER (delay IS NULL) AS unreadable, count(*) FILTER (delay < 0) AS clock_ahead,
       count(*) FILTER (delay >= 0 AND delay < goal_sec) AS within_goal,
       count(*) FILTER (delay >= goal_sec) AS missed,
       list_sort(list(delay) FILTER (delay >= 0))[(95 * (within_goal + missed) + 99) // 100]
           AS p95_delay_sec
FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(ts)) / 1e6 AS delay FROM records)
GROUP BY 1, 2, 3
