-- Bronze with parsed times, finite measures and each row's age among its key's rows (1 is newest).
SELECT *, ingested_at::DATE AS batch_day,
       row_number() OVER (
           PARTITION BY event_id
           ORDER BY fetch_ts DESC, from_ts DESC, to_ts DESC, forecast_gco2_kwh DESC,
                    actual_gco2_kwh DESC, index DESC, fetched_at DESC, source DESC) AS age
FROM (
    SELECT * REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at),
           list_transform([from_ts, to_ts, fetched_at], lambda t: $instant) AS instants,
           instants[1] AS start_ts, instants[2] AS end_ts, instants[3] AS fetch_ts,
           if(isfinite(forecast_gco2_kwh), forecast_gco2_kwh, NULL) AS forecast,
           if(isfinite(actual_gco2_kwh), actual_gco2_kwh, NULL) AS actual
    FROM bronze_events)
