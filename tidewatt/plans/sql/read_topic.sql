SELECT partition_id, msg_offset, appended_at, octet_length(value) AS value_bytes FROM $messages
