SELECT route_id, bus_id, rec_id, lat, lon, speed_kmh,
       if(speed_kmh > 0, 'MOVING', 'IDLE') AS status,
       coalesce(occupancy_pct, 0) || '%' AS occupancy, event_time AS updated_at, arrived_at
FROM bus
WHERE route_id IS NOT NULL AND bus_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY route_id, bus_id ORDER BY arrived_at DESC, rec_id DESC) = 1
