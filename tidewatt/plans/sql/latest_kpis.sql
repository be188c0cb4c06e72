SELECT event_id, start_ts, try_cast(trunc(forecast_gco2_kwh) AS BIGINT) AS latest_forecast,
       try_cast(trunc(actual_gco2_kwh) AS BIGINT) AS latest_actual,
       coalesce(printf('%+.1f', forecast_actual_delta), 'N/A') AS delta_text, index AS latest_index
FROM $latest_reading
