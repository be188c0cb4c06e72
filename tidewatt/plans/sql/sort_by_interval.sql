SELECT event_id, start_ts, end_ts, forecast AS forecast_gco2_kwh, actual AS actual_gco2_kwh, index,
       fetch_ts, source, actual - forecast AS forecast_actual_delta
FROM $silver
ORDER BY start_ts, event_id
