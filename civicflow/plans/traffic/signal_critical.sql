SELECT rec_id, junction_id, avg_wait_sec, 'Force Green Phase' AS action
FROM signals WHERE avg_wait_sec > 75 AND signal_phase = 'RED'
