SELECT cell_name AS zone_id, date_trunc('minute', ts) AS window_start,
       avg(speed_kmh) AS avg_speed, count(*) AS positions, 'EXTEND_GREEN_PHASE' AS action,
       printf('Congestion detected (Avg speed: %.1f km/h)',
              round_even(10 * sum(speed_kmh) / count(*), 0) / 10) AS reason
FROM bus WHERE ts IS NOT NULL AND cell_name IS NOT NULL AND speed_kmh IS NOT NULL
GROUP BY 1, 2 HAVING avg_speed < 10
