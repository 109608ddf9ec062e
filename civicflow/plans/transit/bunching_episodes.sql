SELECT arg_min(rec_id, n) AS first_rec_id, route_id, min(arrived_at) AS started_at,
       max(arrived_at) AS ended_at, count(*) AS positions, count(DISTINCT bus_id) AS buses,
       count(*) FILTER (bunched) AS incidents
FROM bunch_runs GROUP BY route_id, run HAVING incidents > 0
