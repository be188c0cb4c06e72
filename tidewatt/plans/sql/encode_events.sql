SELECT event_id AS message_key, to_json(event)::VARCHAR AS message_value FROM $shape_events AS event
