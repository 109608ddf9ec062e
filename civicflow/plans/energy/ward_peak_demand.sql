WITH sums AS (
    SELECT ward_id, ts::date AS reading_date, time_bucket(INTERVAL 15 MINUTE, ts) AS start,
           sum(kwh_reading) AS kwh
    FROM meters WHERE ts IS NOT NULL AND kwh_reading IS NOT NULL GROUP BY ALL
), city AS (
    SELECT reading_date, first(start ORDER BY round(kwh, 4) DESC, start) AS city_peak_start
    FROM (SELECT reading_date, start, sum(kwh) AS kwh FROM sums GROUP BY ALL) GROUP BY ALL
)
SELECT ward_id, reading_date, first(start ORDER BY round(kwh, 4) DESC, start) AS peak_start,
       first(kwh ORDER BY round(kwh, 4) DESC, start) AS peak_kwh,
       sum(kwh) / nullif(96 * peak_kwh, 0) AS load_factor, city_peak_start,
       coalesce(sum(kwh) FILTER (start = city_peak_start), 0) AS kwh_at_city_peak
FROM sums JOIN city USING (reading_date)
GROUP BY ward_id, reading_date, city_peak_start
