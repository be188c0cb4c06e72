WITH measured AS (SELECT * FROM $points WHERE actual IS NOT NULL)
SELECT p.source, count(*) AS points, avg(abs(p.delta)) AS mae_forecast,
       avg(abs(p.actual - previous.actual)) AS mae_previous,
       avg(abs(p.actual - yesterday.actual)) AS mae_yesterday,
       1 - mae_forecast / nullif(mae_yesterday, 0) AS skill
FROM measured AS p
JOIN measured AS previous ON previous.source = p.source AND previous.start_ts = p.start_ts - INTERVAL 30 MINUTE
JOIN measured AS yesterday ON yesterday.source = p.source AND yesterday.start_ts = p.start_ts - INTERVAL 1 DAY
WHERE p.forecast IS NOT NULL
GROUP BY p.source
