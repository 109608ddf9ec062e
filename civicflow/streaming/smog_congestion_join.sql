SELECT a.rec_id, a.zone_id, a.aqi, a.ts AS reading_time, count(s.rec_id) AS overrides,
       max(s.avg_wait_sec) AS peak_wait_sec
FROM air a
LEFT JOIN (SELECT * FROM signals WHERE avg_wait_sec > 90 AND signal_phase = 'RED') s
       ON s.zone_id = a.zone_id AND s.ts BETWEEN a.ts - INTERVAL 10 MINUTE AND a.ts
WHERE a.aqi > 300 AND a.ts IS NOT NULL
GROUP BY ALL
