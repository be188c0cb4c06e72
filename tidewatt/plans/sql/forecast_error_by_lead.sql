SELECT date_diff('microsecond', fetch_ts, start_ts) // 3600000000 AS lead_hours, count(*) AS predictions,
       avg(outcome - forecast) AS bias, avg(abs(outcome - forecast)) AS mae,
       sqrt(avg((outcome - forecast) ** 2)) AS rmse
FROM (SELECT DISTINCT event_id, start_ts, fetch_ts, forecast
      FROM $bronze
      WHERE forecast IS NOT NULL AND fetch_ts < start_ts)
JOIN (SELECT event_id, arg_max(actual, fetch_ts) AS outcome FROM $observed_actuals GROUP BY ALL)
     USING (event_id)
GROUP BY ALL
