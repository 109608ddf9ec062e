WITH slots AS (
    SELECT meter_id, floor(epoch_us(ts) / 9e8)::bigint AS slot, ward_id, kwh_reading FROM meters
    WHERE meter_id IS NOT NULL AND kwh_reading IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meter_id, slot ORDER BY arrived_at DESC, rec_id DESC) = 1
), gaps AS (
    SELECT *, lead(slot) OVER series - slot AS gap, lead(kwh_reading) OVER series AS next_kwh
    FROM slots WINDOW series AS (PARTITION BY meter_id ORDER BY slot)
), steps AS (
    SELECT meter_id, gap AS step FROM gaps WHERE gap IS NOT NULL GROUP BY meter_id, gap
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY count(*) DESC, gap) = 1
)
SELECT meter_id, make_timestamp(slot * 900000000) AS slot_start, ward_id, kwh_reading,
       false AS estimated
FROM slots
UNION ALL
SELECT meter_id, make_timestamp((slot + ahead) * 900000000), ward_id,
       kwh_reading + (next_kwh - kwh_reading) * ahead / gap, true
FROM gaps JOIN steps USING (meter_id), range(1, 96) AS beats(ahead)
WHERE gap <= 96 AND ahead < gap AND ahead % step = 0
