SELECT event_id, count(*) AS observations, arg_min(actual, fetch_ts) AS first_actual,
       arg_max(actual, fetch_ts) AS final_actual, final_actual - first_actual AS net_revision,
       count(*) FILTER (changed) AS changes,
       coalesce(date_diff('microsecond', min(fetch_ts), max(fetch_ts) FILTER (changed)), 0) / 1e6
           AS settle_seconds
FROM (SELECT *, actual <> lag(actual) OVER (PARTITION BY event_id ORDER BY fetch_ts) AS changed
      FROM $observed_actuals)
GROUP BY event_id
