SELECT msg_id, if(topic = 'bus_gps', 'transit.bus-gps', 'env.aqi') AS out_topic, msg_key,
       arrived_at, sha256(payload) AS payload_sha256
FROM messages WHERE topic IN ('bus_gps', 'air_quality')
