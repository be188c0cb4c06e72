SELECT source, event_id, start_ts, try_cast(trunc(forecast) AS BIGINT) AS latest_forecast,
       try_cast(trunc(actual) AS BIGINT) AS latest_actual,
       coalesce(printf('%+.1f', actual - forecast), 'N/A') AS delta_text, index AS latest_index
FROM $silver
WHERE source IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source ORDER BY start_ts DESC, event_id DESC) = 1
