SELECT topic, partition_no, count(*) AS messages, min(log_offset) AS first_offset,
       max(log_offset) AS last_offset,
       coalesce(sum(step - 1) FILTER (step > 0), 0)::bigint AS missing,
       count(*) FILTER (step = 0) AS stored_again
FROM (SELECT *, log_offset - lag(log_offset)
                OVER (PARTITION BY topic, partition_no ORDER BY log_offset) AS step
      FROM feed_messages)
GROUP BY ALL
