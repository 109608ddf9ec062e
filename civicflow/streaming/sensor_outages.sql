SELECT *, (epoch_us(coalesce(back_at, (SELECT max(arrived_at) FROM air))) - epoch_us(last_seen))
          / 1e6 AS silent_sec
FROM (SELECT sensor_id, arrived_at AS last_seen,
             lead(arrived_at) OVER (PARTITION BY sensor_id ORDER BY arrived_at) AS back_at
      FROM air WHERE sensor_id IS NOT NULL)
WHERE silent_sec > 1200
