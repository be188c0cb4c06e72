SELECT * FROM $flatten_events
