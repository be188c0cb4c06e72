SELECT * FROM $explode_readings WHERE from_ts IS NOT NULL AND to_ts IS NOT NULL
