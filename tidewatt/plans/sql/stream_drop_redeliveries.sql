SELECT DISTINCT * EXCLUDE (ingested_at) FROM bronze_events WHERE event_id IS NOT NULL
