WITH last_readings AS (
    SELECT * FROM air WHERE sensor_id IS NOT NULL AND aqi BETWEEN 0 AND 500
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY arrived_at DESC, rec_id DESC) = 1
), last_cycles AS (
    SELECT * FROM signals WHERE junction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY junction_id ORDER BY arrived_at DESC, rec_id DESC) = 1
), zones AS (
    SELECT zone_id, max(population) AS population
    FROM zone_profile WHERE zone_id IS NOT NULL GROUP BY ALL
)
SELECT zone_id, population, count(sensor_id) AS sensors, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi,
       count(junction_id) AS junctions,
       count(*) FILTER (avg_wait_sec > 90 AND signal_phase = 'RED') AS junctions_to_override
FROM zones LEFT JOIN (FROM last_readings UNION ALL BY NAME FROM last_cycles) USING (zone_id)
GROUP BY ALL
