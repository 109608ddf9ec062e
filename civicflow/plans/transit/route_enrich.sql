SELECT rec_id, bus_id, route_id, route_name, lat, lon, speed_kmh,
       scheduled_arrival_time, terminal, event_time AS enriched_timestamp
FROM bus JOIN schedule USING (route_id)
