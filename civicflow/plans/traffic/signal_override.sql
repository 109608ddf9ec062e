SELECT rec_id, junction_id, zone_id AS zone, 'FORCE_GREEN' AS action,
       'Wait time ' || avg_wait_sec || 's exceeded SLA' AS reason
FROM signals WHERE avg_wait_sec > 90 AND signal_phase = 'RED'
