SELECT event_id, start_ts, end_ts, forecast_gco2_kwh, actual_gco2_kwh, index, fetch_ts, source
FROM $silver
