SELECT topic, partition_no, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_offsets,
    lag(arrived_at) OVER log AS arrived_before, arrived_at AS arrived_after
FROM $all_messages
WINDOW log AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
QUALIFY missing_offsets > 0
