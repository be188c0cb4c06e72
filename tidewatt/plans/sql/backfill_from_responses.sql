SELECT * EXCLUDE (is_new)
FROM (SELECT *, fetched_at[:-7]::TIMESTAMP AS fetched_at_ts, true AS is_new FROM $shape_events
      UNION ALL
      SELECT *, false FROM $read_silver)
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY fetched_at_ts DESC, is_new DESC, forecast_gco2_kwh DESC, actual_gco2_kwh DESC,
             index DESC, source DESC) = 1
