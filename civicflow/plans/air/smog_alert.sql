SELECT rec_id, 'SEVERE_SMOG_ALERT' AS type, zone_id AS zone, sensor_id, aqi AS aqi_reading,
       pm25, pm10
FROM air WHERE aqi > 300
