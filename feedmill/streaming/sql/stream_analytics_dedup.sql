SELECT key_id AS tweet_id, "timestamp", user_id, username, followers, engagement, language, location, arrived_at
FROM $analytics_messages
WHERE reason IS NULL AND key_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key_id ORDER BY arrived_at, partition_no, msg_offset) = 1
