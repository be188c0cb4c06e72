SELECT event_id, fetch_ts, count(DISTINCT (forecast, actual, index)) AS variants, count(*) AS row_count,
       min(actual) AS min_actual, max(actual) AS max_actual
FROM $bronze
WHERE event_id IS NOT NULL AND fetch_ts IS NOT NULL
GROUP BY ALL
HAVING variants >= 2
