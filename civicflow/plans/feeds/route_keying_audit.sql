SELECT route_id, count(*) AS positions, count(*) FILTER (msg_key = route_id) AS keyed_by_route,
       count(DISTINCT partition_no) AS partitions
FROM bus_messages JOIN feed_messages ON msg_id = rec_id
WHERE route_id IS NOT NULL GROUP BY ALL HAVING partitions > 1
