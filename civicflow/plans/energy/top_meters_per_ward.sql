WITH final AS (
    SELECT * FROM meters WHERE ts IS NOT NULL AND meter_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY arrived_at DESC, rec_id DESC) = 1
), totals AS (
    SELECT ward_id, meter_id, sum(kwh_reading) AS total_kwh, count(*) AS readings
    FROM final WHERE ward_id IS NOT NULL AND kwh_reading IS NOT NULL GROUP BY ALL
)
SELECT ward_id,
       row_number() OVER (PARTITION BY ward_id ORDER BY round(total_kwh, 4) DESC, meter_id)::int
           AS place,
       meter_id, total_kwh, readings,
       total_kwh / nullif(sum(total_kwh) OVER (PARTITION BY ward_id), 0) AS ward_share
FROM totals QUALIFY place <= 10
