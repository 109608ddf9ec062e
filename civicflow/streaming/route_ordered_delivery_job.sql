SELECT rec_id, route_id AS msg_key,
       row_number() OVER (PARTITION BY route_id ORDER BY arrived_at, rec_id) AS seq_no,
       bus_id, arrived_at
FROM bus
