SELECT rec_id, sensor_id AS msg_key,
       json_object('sensor_id', sensor_id, 'zone', zone_id, 'pm25', pm25, 'pm10', pm10,
                   'no2', no2, 'aqi', aqi, 'timestamp', event_time)::varchar AS msg_value
FROM air
