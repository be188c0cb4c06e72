SELECT sha256(from_ts || '|' || to_ts || '|' || scope) AS event_id, from_ts, to_ts,
       forecast_gco2_kwh, actual_gco2_kwh, index,
       replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS fetched_at, source
FROM $require_bounds
