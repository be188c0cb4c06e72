SELECT event_id, coalesce(printf('%+.1f', actual - forecast), 'N/A') AS delta_text FROM $silver
