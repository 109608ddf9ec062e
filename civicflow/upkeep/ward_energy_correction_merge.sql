SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS window_start, ward_id, count(*) AS readings,
       sum(kwh_reading) AS total_kwh_consumed, avg(power_factor) AS avg_power_factor,
       max(voltage) AS peak_voltage
FROM (SELECT * FROM meters WHERE ts IS NOT NULL AND meter_id IS NOT NULL
      QUALIFY row_number()
          OVER (PARTITION BY meter_id, ts ORDER BY arrived_at DESC, rec_id DESC) = 1)
GROUP BY ALL
