-- The messages of all three topics with the fields that their records have in common.
SELECT topic, partition_no, msg_offset, arrived_at, msg_key, reason,
    id_str AS tweet_id, user_name AS author, created_at, retweet_count::BIGINT + favorite_count AS engagement
FROM $raw_messages
UNION ALL
SELECT topic, partition_no, msg_offset, arrived_at, msg_key, reason, tweet_id, "user", "timestamp", retweets::BIGINT + likes
FROM $processed_messages
UNION ALL
SELECT topic, partition_no, msg_offset, arrived_at, msg_key, reason, NULL, username, "timestamp", engagement
FROM $analytics_messages
