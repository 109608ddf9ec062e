SELECT route_id, route_name, scheduled_arrival_time, terminal, loaded_at, entry_id FROM schedule
