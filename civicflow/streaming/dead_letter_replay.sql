SELECT msg_id, error_reason, recovered,
       if(recovered, sent_lon, NULL) AS lat, if(recovered, sent_lat, NULL) AS lon
FROM (SELECT msg_id, error_reason, lat AS sent_lat, lon AS sent_lon,
             coalesce(lon BETWEEN 18 AND 19 AND lat BETWEEN 73 AND 74, false) AS recovered
      FROM verdicts WHERE topic = 'bus_gps' AND error_reason IS NOT NULL)
