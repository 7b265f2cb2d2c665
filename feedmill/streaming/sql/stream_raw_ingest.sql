SELECT id_str, text, created_at, hashtags, user_id, user_name, retweet_count, favorite_count, lang
FROM $raw_messages
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY id_str ORDER BY arrived_at, partition_no, msg_offset) = 1
