SELECT rec_id, event_time, 'AQI_EMERGENCY' AS incident_type, sensor_id AS entity_id,
       zone_id AS zone, 'Hazardous air quality detected: AQI ' || aqi AS details
FROM air WHERE aqi > 300
