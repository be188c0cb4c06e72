SELECT ['area_day', 'area', 'day', 'total'][grouping(area, utc_day) + 1] AS level, area, utc_day,
       count(DISTINCT source) AS feed_count, count(*) AS points, avg(actual) AS mean_actual,
       min(actual) AS min_actual, max(actual) AS max_actual
FROM $points JOIN feeds USING (source)
WHERE actual IS NOT NULL AND feeds.area IS NOT NULL
GROUP BY CUBE (area, utc_day)
HAVING count(*) > 0
