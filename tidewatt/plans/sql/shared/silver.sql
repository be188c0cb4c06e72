-- Silver with parsed times and finite measures.
SELECT * REPLACE (make_timestamp(epoch_us(fetched_at_ts)) AS fetched_at_ts),
       list_transform([from_ts, to_ts, fetched_at], lambda t: $instant) AS instants,
       instants[1] AS start_ts, instants[2] AS end_ts, instants[3] AS fetch_ts,
       if(isfinite(forecast_gco2_kwh), forecast_gco2_kwh, NULL) AS forecast,
       if(isfinite(actual_gco2_kwh), actual_gco2_kwh, NULL) AS actual
FROM silver_intervals
