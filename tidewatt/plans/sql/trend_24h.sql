SELECT event_id, source, start_ts, forecast_gco2_kwh, actual_gco2_kwh,
       row_number() OVER (PARTITION BY source ORDER BY start_ts, event_id) AS position
FROM $trailing_range
QUALIFY count(*) OVER (PARTITION BY source) >= 2
