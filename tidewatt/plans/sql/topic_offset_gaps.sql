SELECT partition_id, lag(msg_offset) OVER offsets + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - first_missing AS missing_count, lag(appended_at) OVER offsets AS before_ts,
       appended_at AS after_ts
FROM $read_topic
WINDOW offsets AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing_count > 0
