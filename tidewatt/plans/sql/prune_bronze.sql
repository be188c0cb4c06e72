SELECT event_id, from_ts, to_ts, forecast_gco2_kwh, actual_gco2_kwh, index, fetched_at, source, ingested_at
FROM (SELECT *, ingested_at < TIMESTAMP '2025-04-03' AS is_old FROM $bronze)
QUALIFY NOT is_old OR row_number() OVER (
    PARTITION BY is_old, event_id, from_ts, to_ts, forecast_gco2_kwh, actual_gco2_kwh, index, source
    ORDER BY fetch_ts DESC, fetched_at DESC, ingested_at DESC) = 1
