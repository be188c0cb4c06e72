SELECT * FROM $latest_per_key
