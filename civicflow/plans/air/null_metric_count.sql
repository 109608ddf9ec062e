SELECT sensor_id, count(*) AS readings, count(*) - count(aqi) AS null_aqi,
       count(*) - count(pm25) AS null_pm25, count(*) - count(pm10) AS null_pm10,
       count(*) - count(no2) AS null_no2,
       count(*) FILTER (aqi IS NULL AND pm25 IS NULL AND pm10 IS NULL AND no2 IS NULL) AS all_null,
       null_aqi / readings AS fault_rate
FROM air GROUP BY sensor_id
