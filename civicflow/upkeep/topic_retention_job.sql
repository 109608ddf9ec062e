WITH periods(topic, kept_days) AS (
    VALUES ('bus_gps', 1), ('traffic_signals', 7), ('air_quality', 90), ('smart_meters', 365),
           ('incidents', 7), ('transit.enriched_gps', 1), ('health_advisories', 7),
           ('ward_energy_summary', 7), ('dlq', 30)
), judged AS (
    SELECT *, coalesce(arrived_at < max(arrived_at) OVER () - to_days(kept_days), false) AS gone
    FROM messages LEFT JOIN periods USING (topic)
)
SELECT topic, arrived_at::date AS arrival_date, count(*) FILTER (NOT gone) AS kept,
       count(*) FILTER (gone) AS expired,
       coalesce(sum(octet_length(payload)) FILTER (gone), 0)::bigint AS expired_bytes,
       min(arrived_at) FILTER (NOT gone) AS oldest_kept
FROM judged GROUP BY ALL
