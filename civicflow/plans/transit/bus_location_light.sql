SELECT rec_id, bus_id, lat, lon, speed_kmh AS speed, event_time AS updated_at FROM bus_gps
