-- Each key's newest row of each ingestion day, with Silver's columns.
SELECT event_id, from_ts, to_ts, forecast_gco2_kwh, actual_gco2_kwh, index, fetched_at, source,
       fetch_ts AS fetched_at_ts, batch_day
FROM $bronze
WHERE event_id IS NOT NULL
QUALIFY age = min(age) OVER (PARTITION BY event_id, batch_day)
