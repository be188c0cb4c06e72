WITH measured AS (SELECT * FROM $points JOIN feeds USING (source) WHERE actual IS NOT NULL)
SELECT source, utc_day, count(*) AS points, avg(actual - whole_grid) AS mean_gap,
       count(*) FILTER (actual < whole_grid) AS cleaner_points
FROM measured
JOIN (SELECT start_ts, avg(actual) AS whole_grid FROM measured WHERE scope = 'NATIONAL' GROUP BY ALL)
     USING (start_ts)
WHERE scope <> 'NATIONAL'
GROUP BY ALL
