WITH messages AS $processed_messages
SELECT partition_no, msg_offset,
    CASE row_number() OVER arrivals WHEN 1 THEN 'stored' ELSE 'duplicate' END AS outcome,
    tweet_id, first_value(retweets) OVER arrivals AS retweets, first_value(likes) OVER arrivals AS likes
FROM messages
WHERE reason IS NULL
WINDOW arrivals AS (PARTITION BY tweet_id ORDER BY arrived_at, partition_no, msg_offset)
UNION ALL
SELECT partition_no, msg_offset, 'rejected', NULL, NULL, NULL FROM messages WHERE reason IS NOT NULL
