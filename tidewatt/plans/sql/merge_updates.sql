SELECT * FROM $latest_per_key SEMI JOIN silver_intervals USING (event_id)
