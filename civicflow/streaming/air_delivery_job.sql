SELECT DISTINCT sensor_id, zone_id, pm25, pm10, no2, aqi, event_time, aqi IS NULL AS faulty
FROM air_quality
