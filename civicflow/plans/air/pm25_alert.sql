SELECT rec_id, 'AQI_EMERGENCY' AS type, sensor_id, pm25 AS reading,
       'Dispatch Health Advisory' AS action
FROM air WHERE pm25 > 150
