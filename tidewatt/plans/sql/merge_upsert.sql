SELECT * EXCLUDE (action) FROM $merge_into_silver
