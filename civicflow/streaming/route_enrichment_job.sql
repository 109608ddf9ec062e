SELECT rec_id AS msg_id, bus_id, route_id, route_name, lat, lon, speed_kmh,
       scheduled_arrival_time, terminal, event_time AS enriched_timestamp
FROM bus_messages JOIN schedule USING (route_id)
