WITH originals AS (
    SELECT * FROM signals WHERE ts IS NOT NULL AND junction_id IS NOT NULL
    QUALIFY rec_id = min(rec_id) OVER (PARTITION BY junction_id, ts)
), daily AS (
    SELECT zone_id, ts::date AS traffic_date, junction_id,
           sum(vehicle_count::bigint * avg_wait_sec)::bigint AS delay_vehicle_sec,
           count(*) AS cycles
    FROM originals WHERE zone_id IS NOT NULL AND vehicle_count >= 0 AND avg_wait_sec >= 0
    GROUP BY ALL
)
SELECT zone_id, traffic_date,
       row_number() OVER (PARTITION BY zone_id, traffic_date
                          ORDER BY delay_vehicle_sec DESC, junction_id)::int AS place,
       junction_id, delay_vehicle_sec, cycles
FROM daily QUALIFY place <= 5
