SELECT msg_id, topic, msg_key, text AS payload_text, arrived_at
FROM verdicts WHERE error_reason IS NULL
