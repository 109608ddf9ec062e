SELECT topic, count(*) AS messages, count(*) FILTER (copy_no > 1) AS repeats,
       max(copy_no) AS most_copies, max(since_first) FILTER (copy_no > 1) AS latest_repeat_sec
FROM (SELECT topic, row_number() OVER copies AS copy_no,
             (epoch_us(arrived_at) - epoch_us(min(arrived_at) OVER copies)) / 1e6 AS since_first
      FROM feed_messages WHERE octet_length(payload) > 0
      WINDOW copies AS (PARTITION BY topic, msg_key, payload ORDER BY arrived_at))
GROUP BY ALL
