SELECT * FROM $sort_by_interval ORDER BY start_ts DESC, event_id DESC LIMIT 1
