SELECT CASE grouping(incident_type, zone_id, arrival_date)
            WHEN 0 THEN 'day' WHEN 1 THEN 'zone' WHEN 3 THEN 'type' ELSE 'all' END AS grain,
       incident_type, zone_id, arrival_date, count(*) AS incidents,
       count(DISTINCT (incident_type, entity)) FILTER (entity IS NOT NULL) AS entities
FROM (SELECT 'AQI_EMERGENCY' AS incident_type, zone_id, arrived_at::date AS arrival_date,
             sensor_id AS entity
      FROM air WHERE aqi > 300
      UNION ALL
      SELECT 'TRAFFIC_GRIDLOCK', zone_id, arrived_at::date, junction_id
      FROM jam_runs WHERE cycles >= 3)
GROUP BY ROLLUP (incident_type, zone_id, arrival_date)
HAVING count(*) > 0
