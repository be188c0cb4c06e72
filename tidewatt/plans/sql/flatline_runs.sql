SELECT source, min(start_ts) AS run_start, max(start_ts) + INTERVAL 30 MINUTE AS run_end,
       count(*) AS points, actual AS actual_gco2_kwh
FROM (SELECT *, epoch(start_ts) - 1800 * row_number() OVER (PARTITION BY source, actual ORDER BY start_ts) AS run
      FROM $points
      WHERE actual IS NOT NULL)
GROUP BY source, actual, run
HAVING count(*) >= 6
