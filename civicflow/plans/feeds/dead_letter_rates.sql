SELECT topic, msg_key, count(*) AS messages,
       count(*) FILTER (error_reason = 'INVALID_JSON_FORMAT') AS invalid_json,
       count(*) FILTER (error_reason = 'NULL_METRIC_VALUE') AS null_metric,
       count(*) FILTER (error_reason = 'OUT_OF_RANGE_AQI') AS aqi_out_of_range,
       count(*) FILTER (error_reason = 'IMPOSSIBLE_GEO_COORDINATES') AS impossible_geo,
       count(error_reason) / count(*) AS failure_rate,
       max(arrived_at) FILTER (error_reason IS NOT NULL) AS last_failure
FROM verdicts GROUP BY ALL HAVING count(error_reason) > 0
