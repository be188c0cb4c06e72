SELECT source, event_id, start_ts, fetch_ts, forecast AS forecast_gco2_kwh, actual AS actual_gco2_kwh, index,
       max(fetch_ts) OVER (PARTITION BY source) AS latest_fetch,
       count(*) OVER (PARTITION BY source) AS rows_seen
FROM $bronze
WHERE event_id IS NOT NULL AND source IS NOT NULL AND start_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source
    ORDER BY start_ts DESC, fetch_ts DESC, event_id DESC, forecast DESC, actual DESC, index DESC) = 1
