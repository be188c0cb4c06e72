SELECT * FROM $latest_per_key ANTI JOIN silver_intervals USING (event_id)
