SELECT utc_day,
       (row_number() OVER (PARTITION BY utc_day ORDER BY abs(delta) DESC, source, start_ts))::INT AS position,
       source, start_ts, forecast AS forecast_gco2_kwh, actual AS actual_gco2_kwh,
       delta AS forecast_actual_delta
FROM $points
WHERE delta IS NOT NULL
QUALIFY position <= 10
