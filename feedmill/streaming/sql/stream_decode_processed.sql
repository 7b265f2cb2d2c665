SELECT partition_no, msg_offset, body IS NOT NULL AS well_formed,
    tweet_id, text, "user", hashtags, "timestamp", retweets, likes
FROM $processed_messages
