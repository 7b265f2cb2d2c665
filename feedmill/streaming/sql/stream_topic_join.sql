SELECT p.key_id AS tweet_id, p.partition_no AS processed_partition, p.msg_offset AS processed_offset,
    a.partition_no AS analytics_partition, a.msg_offset AS analytics_offset,
    p.hashtags, p.likes, a.followers, a.language, a.location
FROM $processed_messages AS p
LEFT JOIN $analytics_messages AS a
    ON a.key_id = p.key_id AND a.body IS NOT NULL
    AND a.arrived_at BETWEEN p.arrived_at - INTERVAL 600 SECOND AND p.arrived_at + INTERVAL 600 SECOND
WHERE p.body IS NOT NULL AND p.key_id IS NOT NULL
