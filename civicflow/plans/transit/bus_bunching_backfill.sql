SELECT rec_id, event_time, 'BUS_BUNCHING' AS incident_type, route_id AS entity_id,
       'TRANSIT_NET' AS zone,
       'Buses ' || bus_id || ' and ' || other_bus_id || ' bunched under 200m for > 5 min.'
           AS details
FROM bunch_runs WHERE bunched
