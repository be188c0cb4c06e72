SELECT source, half_hour, points, list_avg(sorted) AS mean_actual,
       sorted[(points + 9) // 10] AS p10_actual, sorted[(points + 1) // 2] AS p50_actual,
       sorted[(points * 9 + 9) // 10] AS p90_actual
FROM (SELECT source, (hour(start_ts) * 2 + minute(start_ts) // 30)::INT AS half_hour, count(*) AS points,
             list_sort(list(actual)) AS sorted
      FROM $points
      WHERE actual IS NOT NULL
      GROUP BY ALL)
