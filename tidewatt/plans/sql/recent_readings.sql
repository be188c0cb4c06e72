SELECT event_id, source, start_ts, forecast AS forecast_gco2_kwh, actual AS actual_gco2_kwh,
       actual - forecast AS forecast_actual_delta, index
FROM $bronze
WHERE event_id IS NOT NULL AND age = 1 AND start_ts >= TIMESTAMP '2025-04-03 18:00:00'
