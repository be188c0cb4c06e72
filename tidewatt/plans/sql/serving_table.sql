SELECT *, row_number() OVER (ORDER BY start_ts, event_id) AS position FROM $sort_by_interval
