SELECT p.event_id, p.fetch_ts AS forecast_ts, forecast AS forecast_gco2_kwh, max(a.fetch_ts) AS actual_ts,
       arg_max(actual, a.fetch_ts) AS actual_gco2_kwh, actual_gco2_kwh - forecast AS forecast_actual_delta
FROM (SELECT DISTINCT event_id, fetch_ts, forecast
      FROM $bronze
      WHERE event_id IS NOT NULL AND forecast IS NOT NULL AND fetch_ts < start_ts) AS p
LEFT JOIN $observed_actuals AS a
  ON a.event_id = p.event_id AND a.fetch_ts > p.fetch_ts AND a.fetch_ts <= p.fetch_ts + INTERVAL 24 HOUR
GROUP BY p.event_id, p.fetch_ts, forecast
