SELECT strftime(window_end, '%Y-%m-%d %H:%M:%S') AS alert_time, zone_id AS zone,
       avg(aqi) AS rolling_avg_aqi, zone_name, population, number_schools,
       if(avg(aqi) > 200, 'CRITICAL: Enact immediate indoor schooling protocol',
          'WARNING: Restrict outdoor physical activity for vulnerable age groups')
           AS health_advisory_text
FROM air_in_windows JOIN zone_profile USING (zone_id)
GROUP BY ALL
HAVING rolling_avg_aqi > 150
