WITH marked AS (
    SELECT *, route_id IS DISTINCT FROM lag(route_id)
              OVER (PARTITION BY bus_id ORDER BY arrived_at, rec_id) AS changed
    FROM bus WHERE bus_id IS NOT NULL AND route_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (changed)
              OVER (PARTITION BY bus_id ORDER BY arrived_at, rec_id)::int AS version_no
    FROM marked
)
SELECT bus_id, version_no, route_id, min(arrived_at) AS valid_from,
       lead(min(arrived_at)) OVER (PARTITION BY bus_id ORDER BY version_no) AS valid_to,
       count(*) AS positions
FROM numbered GROUP BY bus_id, version_no, route_id
