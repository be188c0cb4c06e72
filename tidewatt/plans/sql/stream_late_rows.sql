WITH bronze AS $bronze, limits AS (
    SELECT batch_day,
           max(max(fetch_ts)) OVER (ORDER BY batch_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 1 HOUR AS limit_ts
    FROM bronze
    GROUP BY batch_day)
SELECT batch_day, event_id, source, fetch_ts, limit_ts,
       date_diff('microsecond', fetch_ts, limit_ts) / 1e6 AS late_seconds
FROM bronze JOIN limits USING (batch_day)
WHERE fetch_ts < limit_ts
