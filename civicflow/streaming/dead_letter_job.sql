SELECT msg_id, topic AS original_topic, error_reason, text AS raw_payload
FROM verdicts WHERE error_reason IS NOT NULL
