SELECT rec_id AS msg_id, 'alerts.incidents' AS out_topic, 'SEVERE_SMOG_ALERT' AS label,
       sensor_id AS entity_id, zone_id AS zone, aqi AS aqi_reading, pm25, pm10
FROM air_messages WHERE aqi > 300
UNION ALL BY NAME
SELECT rec_id AS msg_id, 'traffic_signals.control' AS out_topic, 'FORCE_GREEN' AS label,
       junction_id AS entity_id, zone_id AS zone,
       'Wait time ' || avg_wait_sec || 's exceeded SLA' AS reason
FROM signal_messages WHERE avg_wait_sec > 90 AND signal_phase = 'RED'
UNION ALL BY NAME
SELECT rec_id AS msg_id, 'dashboard.bus-locations' AS out_topic,
       if(speed_kmh > 0, 'MOVING', 'IDLE') AS label, bus_id AS entity_id, route_id, lat, lon,
       coalesce(occupancy_pct, 0) || '%' AS occupancy
FROM bus_messages
