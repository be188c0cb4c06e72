WITH measured AS (SELECT * FROM $points JOIN feeds USING (source) WHERE actual IS NOT NULL)
SELECT area, a.source AS source_a, b.source AS source_b, count(*) AS points,
       CASE WHEN min(a.actual) < max(a.actual) AND min(b.actual) < max(b.actual)
            THEN corr(a.actual, b.actual) END AS correlation,
       avg(abs(a.actual - b.actual)) AS mean_abs_gap
FROM measured AS a JOIN measured AS b USING (area, start_ts)
WHERE a.source < b.source
GROUP BY ALL
HAVING count(*) >= 48
