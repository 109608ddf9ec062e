SELECT strftime(start, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(start + INTERVAL 15 MINUTE, '%Y-%m-%d %H:%M:%S') AS window_end,
       ward_id, sum(kwh_reading) AS total_kwh_consumed, avg(power_factor) AS avg_power_factor,
       max(voltage) AS peak_voltage, strftime(start, '%Y-%m-%d') AS date
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) AS start FROM meters)
WHERE ts IS NOT NULL
GROUP BY start, ward_id
