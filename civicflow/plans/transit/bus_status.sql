SELECT rec_id, bus_id, route_id, lat, lon, if(speed_kmh > 0, 'MOVING', 'IDLE') AS status,
       coalesce(occupancy_pct, 0) || '%' AS occupancy
FROM bus_gps
