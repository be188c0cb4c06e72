WITH candidates AS (
    SELECT source, utc_day, start_ts AS window_start, avg(forecast) OVER two_hours AS mean_forecast,
           if(count(actual) OVER two_hours = 4, avg(actual) OVER two_hours, NULL) AS mean_actual
    FROM $points
    WINDOW two_hours AS (PARTITION BY source, utc_day ORDER BY start_ts
                         RANGE BETWEEN CURRENT ROW AND INTERVAL 90 MINUTE FOLLOWING)
    QUALIFY count(forecast) OVER two_hours = 4)
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY source, utc_day ORDER BY mean_forecast, window_start) = 1
