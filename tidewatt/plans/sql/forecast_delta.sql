SELECT event_id, forecast_gco2_kwh, actual_gco2_kwh, forecast_actual_delta FROM $sort_by_interval
