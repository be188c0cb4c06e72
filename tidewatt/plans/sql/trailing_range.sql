SELECT * FROM $sort_by_interval WHERE start_ts >= TIMESTAMP '2025-03-30'
