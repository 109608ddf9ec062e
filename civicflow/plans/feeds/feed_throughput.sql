WITH counted AS (
    SELECT topic, payload, date_trunc('hour', arrived_at) AS arrival_hour,
           count(*) OVER (PARTITION BY arrival_hour) AS in_hour,
           count(*) OVER (PARTITION BY topic, date_trunc('second', arrived_at)) AS in_second,
           count(*) OVER (PARTITION BY topic, arrival_hour, partition_no) AS in_partition
    FROM messages
)
SELECT topic, arrival_hour, count(*) AS messages,
       coalesce(sum(octet_length(payload)), 0)::bigint AS payload_bytes,
       count(*) / min(in_hour) AS mix_share, max(in_second) AS peak_per_second,
       max(in_partition) / count(*) AS busiest_partition_share
FROM counted GROUP BY ALL
