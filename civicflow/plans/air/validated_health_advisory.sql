WITH raw AS (
    SELECT zone_id, window_end, avg(aqi) AS raw_avg_aqi FROM air_rows_in_windows GROUP BY ALL
), clean AS (
    SELECT zone_id, window_end, avg(aqi) AS clean_avg_aqi
    FROM (SELECT DISTINCT * EXCLUDE (rec_id, arrived_at) FROM air_rows_in_windows)
    WHERE pm25 IS NOT NULL AND aqi BETWEEN 0 AND 500 GROUP BY ALL
)
SELECT zone_id, window_end, raw_avg_aqi, clean_avg_aqi,
       CASE WHEN raw_avg_aqi > 200 THEN 'CRITICAL' WHEN raw_avg_aqi > 150 THEN 'WARNING'
            ELSE 'NONE' END AS raw_level,
       CASE WHEN clean_avg_aqi > 200 THEN 'CRITICAL' WHEN clean_avg_aqi > 150 THEN 'WARNING'
            ELSE 'NONE' END AS clean_level,
       raw_level <> clean_level AS changed
FROM raw LEFT JOIN clean USING (zone_id, window_end)
WHERE zone_id IN (SELECT zone_id FROM zone_profile) AND (raw_avg_aqi > 150 OR clean_avg_aqi > 150)
