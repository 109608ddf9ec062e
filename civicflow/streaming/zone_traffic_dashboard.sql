SELECT zone_id, time_bucket(INTERVAL 15 MINUTE, ts) AS window_start, count(*) AS cycles,
       sum(vehicle_count)::bigint AS vehicles, max(avg_wait_sec) AS max_wait_sec,
       sum(vehicle_count::bigint * avg_wait_sec) FILTER (vehicle_count > 0)
           / sum(vehicle_count) FILTER (vehicle_count > 0 AND avg_wait_sec IS NOT NULL)
           AS wait_per_vehicle_sec,
       count(*) FILTER (signal_phase = 'RED' AND avg_wait_sec > 75) AS critical_cycles,
       count(*) FILTER (signal_phase = 'RED' AND avg_wait_sec > 90) AS override_cycles
FROM signals WHERE ts IS NOT NULL
GROUP BY ALL
