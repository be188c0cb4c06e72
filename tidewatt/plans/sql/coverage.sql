SELECT min(start_ts) AS coverage_start, max(end_ts) AS coverage_end FROM $silver
