SELECT rec_id, route_id, bus_id, other_bus_id, distance_m, close_buses FROM bunch_runs
