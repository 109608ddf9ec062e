WITH decoded AS (
    SELECT rec_id, ts FROM bus_messages UNION ALL SELECT rec_id, ts FROM signal_messages
    UNION ALL SELECT rec_id, ts FROM air_messages UNION ALL SELECT rec_id, ts FROM meter_messages
)
SELECT topic,
       CASE WHEN topic NOT IN ('bus_gps', 'traffic_signals', 'air_quality', 'smart_meters')
                THEN 'UNKNOWN_TOPIC'
            WHEN body IS NULL THEN 'INVALID_JSON_FORMAT'
            WHEN ts IS NULL THEN 'UNREADABLE_TIME'
            ELSE 'LANDED' END AS outcome,
       ts::date AS event_date, count(*) AS messages
FROM messages LEFT JOIN decoded ON msg_id = rec_id
GROUP BY ALL
