-- The latest fetch wins. Among equal ones it is the batch applied last, which is the earliest day.
SELECT * EXCLUDE (batch_day)
FROM (SELECT * FROM $daily_newest UNION ALL SELECT *, NULL FROM $read_silver)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fetched_at_ts DESC, batch_day) = 1
