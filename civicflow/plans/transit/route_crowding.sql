SELECT route_id, hour(ts)::int AS hour_of_day, route_name, count(*) AS positions,
       avg(occupancy_pct) AS avg_occupancy_pct,
       count(*) FILTER (occupancy_pct >= 80) / nullif(count(occupancy_pct), 0) AS crowded_share,
       1 - count(*) FILTER (speed_kmh > 0) / count(*) AS idle_share
FROM bus JOIN schedule USING (route_id) WHERE ts IS NOT NULL GROUP BY ALL
