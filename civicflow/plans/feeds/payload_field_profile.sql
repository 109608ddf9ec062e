WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS payloads FROM messages WHERE body IS NOT NULL
)
SELECT topic, field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       count(DISTINCT msg_id) AS messages, count(DISTINCT msg_id) / min(payloads) AS topic_share,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM objects, LATERAL json_each(body) field
GROUP BY 1, 2, 3
