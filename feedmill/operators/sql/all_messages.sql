-- What the messages of the three topics have in common.
SELECT topic, partition_no, msg_offset, arrived_at, msg_key, msg_value, body, key_id, posted_at, reason
FROM ($raw_messages UNION ALL BY NAME $processed_messages UNION ALL BY NAME $analytics_messages)
