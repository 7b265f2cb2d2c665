SELECT topic, partition_no, msg_offset, arrived_at, msg_key, msg_value, reason
FROM $all_messages
WHERE reason IS NOT NULL
