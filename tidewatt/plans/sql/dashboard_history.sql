SELECT source, tick_ts, event_id, start_ts, fetch_ts, forecast AS forecast_gco2_kwh,
       actual AS actual_gco2_kwh
FROM generate_series(TIMESTAMP '2025-03-31 01:00:00', TIMESTAMP '2025-04-04 18:00:00', INTERVAL 1 HOUR)
     AS ticks(tick_ts)
JOIN $bronze ON ingested_at <= tick_ts
WHERE event_id IS NOT NULL AND source IS NOT NULL AND start_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source, tick_ts
    ORDER BY start_ts DESC, fetch_ts DESC, event_id DESC, forecast DESC, actual DESC) = 1
