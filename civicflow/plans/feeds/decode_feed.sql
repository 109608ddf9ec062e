SELECT rec_id AS msg_id, 'bus_gps' AS topic, bus_id AS device_id, route_id AS area_id,
       ts AS reading_time, lat, lon, speed_kmh, occupancy_pct
FROM bus_messages
UNION ALL BY NAME
SELECT rec_id AS msg_id, 'traffic_signals' AS topic, junction_id AS device_id, zone_id AS area_id,
       ts AS reading_time, vehicle_count, avg_wait_sec, signal_phase
FROM signal_messages
UNION ALL BY NAME
SELECT rec_id AS msg_id, 'air_quality' AS topic, sensor_id AS device_id, zone_id AS area_id,
       ts AS reading_time, pm25, pm10, no2, aqi
FROM air_messages
UNION ALL BY NAME
SELECT rec_id AS msg_id, 'smart_meters' AS topic, meter_id AS device_id, ward_id AS area_id,
       ts AS reading_time, kwh_reading, voltage, power_factor
FROM meter_messages
