SELECT rec_id, event_time, 'AQI_EMERGENCY' AS incident_type, sensor_id AS entity_id,
       zone_id AS zone, 'Hazardous air quality detected: AQI ' || aqi AS details
FROM air WHERE aqi > 300
UNION ALL
SELECT rec_id, event_time, 'TRAFFIC_GRIDLOCK', junction_id, zone_id,
       'Gridlock detected: Wait time > 180s for ' || cycles || ' consecutive cycles'
FROM jam_runs WHERE cycles >= 3
UNION ALL
SELECT rec_id, event_time, 'BUS_BUNCHING', route_id, 'TRANSIT_NET',
       'Buses ' || bus_id || ' and ' || other_bus_id || ' bunched under 200m for > 5 min.'
FROM bunch_runs WHERE bunched
