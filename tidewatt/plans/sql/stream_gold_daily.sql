SELECT source, start_ts::DATE AS utc_day, count(*) AS intervals, count(actual) AS actual_intervals,
       avg(actual) AS mean_actual, max(actual) AS max_actual, avg(actual - forecast) AS mean_delta
FROM $bronze
WHERE event_id IS NOT NULL AND age = 1 AND source IS NOT NULL AND start_ts IS NOT NULL
GROUP BY ALL
