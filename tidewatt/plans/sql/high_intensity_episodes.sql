SELECT source, min(start_ts) AS episode_start, max(start_ts) + INTERVAL 30 MINUTE AS episode_end,
       count(*) AS points, max(actual) AS peak_actual, avg(actual) AS mean_actual
FROM (SELECT *, epoch(start_ts) - 1800 * row_number() OVER (PARTITION BY source ORDER BY start_ts) AS episode
      FROM $points
      WHERE index IN ('high', 'very high'))
GROUP BY source, episode
