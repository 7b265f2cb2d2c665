SELECT partition_no, msg_offset, body IS NOT NULL AS well_formed,
    id_str, text, created_at, hashtags, user_id, user_name, retweet_count, favorite_count, lang
FROM $raw_messages
