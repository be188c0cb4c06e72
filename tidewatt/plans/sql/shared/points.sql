-- One Silver row per source and half hour.
SELECT source, start_ts, start_ts::DATE AS utc_day, forecast, actual, actual - forecast AS delta, index
FROM $silver
WHERE source IS NOT NULL AND epoch_us(start_ts) % 1800000000 = 0
QUALIFY row_number() OVER (PARTITION BY source, start_ts ORDER BY fetched_at_ts DESC, event_id DESC) = 1
