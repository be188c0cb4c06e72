SELECT event_id, source, start_ts, forecast_gco2_kwh, actual_gco2_kwh
FROM $trailing_range
QUALIFY count(*) OVER () >= 2
ORDER BY start_ts, event_id
