SELECT source, start_ts, count(actual) OVER last_day AS actual_points,
       avg(actual) OVER last_day AS mean_actual, min(actual) OVER last_day AS min_actual,
       max(actual) OVER last_day AS max_actual, avg(abs(delta)) OVER last_day AS mae
FROM $points
WINDOW last_day AS (PARTITION BY source ORDER BY start_ts RANGE INTERVAL 24 HOUR PRECEDING)
