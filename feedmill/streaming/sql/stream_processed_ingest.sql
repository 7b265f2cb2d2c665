SELECT tweet_id, text, "user", hashtags, "timestamp", retweets, likes
FROM $processed_messages
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY arrived_at, partition_no, msg_offset) = 1
