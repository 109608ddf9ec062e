WITH daily AS (
    SELECT ward_id, ts::date AS reading_date, sum(kwh_reading) AS total_kwh
    FROM meters WHERE ts IS NOT NULL AND kwh_reading IS NOT NULL GROUP BY ALL
)
SELECT d.*,
       d.total_kwh / (SELECT nullif(total_kwh, 0) FROM daily
                      WHERE ward_id IS NOT DISTINCT FROM d.ward_id
                        AND reading_date = d.reading_date - 1) AS ratio_to_previous_day,
       (SELECT avg(total_kwh) FROM daily
        WHERE ward_id IS NOT DISTINCT FROM d.ward_id
          AND reading_date BETWEEN d.reading_date - 6 AND d.reading_date) AS mean_kwh_7d,
       d.total_kwh / (SELECT nullif(sum(total_kwh), 0) FROM daily
                      WHERE reading_date = d.reading_date) AS city_share
FROM daily d
