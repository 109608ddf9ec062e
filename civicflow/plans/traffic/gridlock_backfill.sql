SELECT rec_id, event_time, 'TRAFFIC_GRIDLOCK' AS incident_type, junction_id AS entity_id,
       zone_id AS zone,
       'Gridlock detected: Wait time > 180s for ' || cycles || ' consecutive cycles' AS details,
       cycles::int AS cycles
FROM jam_runs WHERE cycles >= 3
