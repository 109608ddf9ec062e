SELECT zone_id, window_start::date AS exposure_date,
       5 * count(*) FILTER (level > 150) AS advisory_minutes,
       5 * count(*) FILTER (level > 200) AS critical_minutes,
       advisory_minutes * max(residents) AS person_minutes,
       critical_minutes * max(schools) AS school_minutes
FROM (SELECT zone_id, window_start, avg(aqi) AS level
      FROM air_in_windows WHERE aqi IS NOT NULL GROUP BY ALL)
JOIN (SELECT zone_id, max(population) AS residents, max(number_schools) AS schools
      FROM zone_profile GROUP BY ALL) USING (zone_id)
GROUP BY 1, 2
