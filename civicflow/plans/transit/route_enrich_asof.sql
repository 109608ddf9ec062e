SELECT rec_id, bus_id, b.route_id, entry_id, route_name, scheduled_arrival_time, terminal
FROM bus b LEFT JOIN entries e ON e.route_id = b.route_id AND e.loaded_at <= b.arrived_at
QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY loaded_at DESC, entry_id DESC) = 1
