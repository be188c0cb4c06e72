SELECT * EXCLUDE (readable, last_offset)
FROM $parse_events
LEFT JOIN (SELECT partition_id, max(msg_offset) AS last_offset
           FROM $read_topic
           WHERE appended_at < TIMESTAMP '2025-04-05'
           GROUP BY ALL) USING (partition_id)
WHERE last_offset IS NULL OR msg_offset > last_offset
