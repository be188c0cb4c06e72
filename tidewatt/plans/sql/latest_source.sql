SELECT coalesce(max(source), 'N/A') AS latest_source FROM $latest_reading
