SELECT event_id, from_ts, to_ts, forecast_gco2_kwh, actual_gco2_kwh, index, fetched_at, source,
       ingested_at, fetch_ts AS fetched_at_ts
FROM $bronze
