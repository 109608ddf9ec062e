SELECT 'alerts.incidents' AS out_topic, rec_id AS msg_id, sensor_id AS entity_id,
       NULL::timestamp AS window_start, pm25 AS reading, 'Dispatch Health Advisory' AS action
FROM air_messages WHERE pm25 > 150
UNION ALL BY NAME
SELECT 'dashboard.bus-locations' AS out_topic, rec_id AS msg_id, bus_id AS entity_id,
       speed_kmh::double AS reading, lat, lon, event_time AS updated_at
FROM bus_messages
UNION ALL BY NAME
SELECT 'traffic.signals.control' AS out_topic, cell_name AS entity_id,
       date_trunc('minute', ts) AS window_start, avg(speed_kmh) AS reading,
       'EXTEND_GREEN_PHASE' AS action
FROM bus_messages WHERE ts IS NOT NULL AND cell_name IS NOT NULL
GROUP BY ALL HAVING reading < 10
