SELECT event_id, source, instants[1] AS start_ts, instants[2] AS end_ts, forecast_gco2_kwh,
       actual_gco2_kwh, actual_gco2_kwh - forecast_gco2_kwh AS forecast_actual_delta, index,
       instants[3] AS fetch_ts
FROM (SELECT *, list_transform([from_ts, to_ts, fetched_at], lambda t: $instant) AS instants
      FROM $shape_events)
WHERE start_ts >= TIMESTAMP '2025-04-06'
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY fetch_ts DESC, forecast_gco2_kwh DESC, actual_gco2_kwh DESC, index DESC, source DESC) = 1
