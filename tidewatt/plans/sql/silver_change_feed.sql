SELECT batch_day, event_id,
       if(row_number() OVER batches = 1, 'insert', 'update') AS change_type,
       lag(forecast_gco2_kwh) OVER batches AS old_forecast, forecast_gco2_kwh AS new_forecast,
       lag(actual_gco2_kwh) OVER batches AS old_actual, actual_gco2_kwh AS new_actual,
       lag(index) OVER batches AS old_index, index AS new_index
FROM (SELECT * FROM $daily_newest UNION ALL SELECT *, NULL FROM $read_silver)
WINDOW batches AS (PARTITION BY event_id ORDER BY batch_day NULLS FIRST)
QUALIFY batch_day IS NOT NULL
    AND (change_type = 'insert' OR old_forecast IS DISTINCT FROM new_forecast
         OR old_actual IS DISTINCT FROM new_actual OR old_index IS DISTINCT FROM new_index)
