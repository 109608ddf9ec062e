SELECT 'control' AS reader, rec_id AS msg_id, junction_id, avg_wait_sec,
       'Force Green Phase' AS action
FROM signal_messages WHERE avg_wait_sec > 75 AND signal_phase = 'RED'
UNION ALL
SELECT 'analytics', rec_id, junction_id, avg_wait_sec, NULL FROM signal_messages
