WITH advised AS (
    SELECT rec_id FROM air_in_windows
    QUALIFY avg(aqi) OVER (PARTITION BY zone_id, window_start) > 150
)
SELECT zone_id, coalesce(aqi > 300, false) AS aqi_alert, coalesce(pm25 > 150, false) AS pm25_alert,
       rec_id IN (SELECT rec_id FROM advised) AS under_advisory,
       count(*) AS readings, count(DISTINCT sensor_id) AS sensors
FROM air WHERE zone_id IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2, 3, 4
