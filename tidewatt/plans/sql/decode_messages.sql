SELECT partition_id, msg_offset, text FROM $messages
