SELECT event_id, from_ts, to_ts, forecast_gco2_kwh, actual_gco2_kwh, index, fetched_at, source,
       fetch_ts AS fetched_at_ts
FROM $bronze
WHERE event_id IS NOT NULL AND age = 1
