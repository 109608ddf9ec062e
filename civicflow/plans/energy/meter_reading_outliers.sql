SELECT *, median(reading_wh) OVER (PARTITION BY meter_id, hour_of_day) AS median_wh
FROM (SELECT rec_id, meter_id, hour(ts)::int AS hour_of_day,
             round_even(kwh_reading * 1000, 0) AS reading_wh
      FROM meters WHERE ts IS NOT NULL AND meter_id IS NOT NULL)
QUALIFY median_wh > 0 AND reading_wh > 5 * median_wh
