WITH spells AS (
    SELECT first(rec_id ORDER BY cycles) AS first_rec_id, junction_id,
           first(zone_id ORDER BY cycles) AS zone_id, min(arrived_at) AS started_at,
           max(arrived_at) AS ended_at, count(*) AS cycles, max(avg_wait_sec) AS peak_wait_sec
    FROM jam_runs WHERE avg_wait_sec > 180 GROUP BY junction_id, run HAVING count(*) >= 3
)
SELECT s.*, (SELECT nullif(count(*), 0) FROM spells
             WHERE zone_id = s.zone_id AND s.started_at BETWEEN started_at AND ended_at)
            AS concurrent
FROM spells s
