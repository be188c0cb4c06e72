SELECT * EXCLUDE (partition_id, msg_offset, readable) FROM $parse_events
