SELECT event_id AS message_key, * FROM $shape_events
