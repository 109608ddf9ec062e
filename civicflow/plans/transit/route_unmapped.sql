SELECT route_id, count(*) AS positions, count(DISTINCT bus_id) AS buses,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM bus ANTI JOIN entries USING (route_id) GROUP BY ALL
