-- The greatest finite actual per key and fetch instant.
SELECT event_id, fetch_ts, max(actual) AS actual
FROM $bronze
WHERE event_id IS NOT NULL AND fetch_ts IS NOT NULL AND actual IS NOT NULL
GROUP BY ALL
