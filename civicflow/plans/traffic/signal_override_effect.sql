WITH cycles AS (
    SELECT * FROM signals WHERE ts IS NOT NULL AND junction_id IS NOT NULL
    QUALIFY rec_id = min(rec_id) OVER (PARTITION BY junction_id, ts)
), followed AS (
    SELECT *, CASE WHEN lead(ts) OVER junction <= ts + INTERVAL 300 SECOND
                   THEN lead(avg_wait_sec) OVER junction END AS wait_after
    FROM cycles WINDOW junction AS (PARTITION BY junction_id ORDER BY ts)
)
SELECT junction_id, count(*) AS overrides, count(wait_after) AS followed_up,
       count(*) FILTER (wait_after <= 90) AS relieved,
       avg(avg_wait_sec) FILTER (wait_after IS NOT NULL) AS avg_wait_before,
       avg(wait_after) AS avg_wait_after
FROM followed WHERE avg_wait_sec > 90 AND signal_phase = 'RED' GROUP BY ALL
