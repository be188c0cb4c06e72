SELECT * EXCLUDE (batch_day) FROM $daily_newest
QUALIFY batch_day = max(batch_day) OVER (PARTITION BY event_id)
