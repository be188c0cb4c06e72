SELECT source, utc_day, count(*) AS points, count(actual) AS actual_points, avg(forecast) AS mean_forecast,
       avg(actual) AS mean_actual, min(actual) AS min_actual, max(actual) AS max_actual,
       avg(delta) AS mean_delta, first(index ORDER BY frequency DESC, index) AS top_index
FROM (SELECT *, count(index) OVER (PARTITION BY source, utc_day, index) AS frequency FROM $points)
GROUP BY source, utc_day
