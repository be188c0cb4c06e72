SELECT source, window_start, window_start + INTERVAL 30 MINUTE AS window_end, count(*) AS row_count,
       count(actual) AS actual_rows, avg(actual) AS mean_actual, max(actual) AS max_actual
FROM (SELECT source, actual,
             time_bucket(INTERVAL 10 MINUTE, fetch_ts) - to_minutes(unnest([0, 10, 20])) AS window_start
      FROM $bronze
      WHERE source IS NOT NULL AND fetch_ts IS NOT NULL)
GROUP BY ALL
