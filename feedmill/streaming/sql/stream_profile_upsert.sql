SELECT user_id, username, followers, location,
    min(posted_at) OVER (PARTITION BY user_id) AS first_seen, posted_at AS last_seen
FROM ($timed_analytics UNION ALL BY NAME $analytics_messages)
WHERE user_id IS NOT NULL AND posted_at IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id
    ORDER BY posted_at DESC, arrived_at DESC NULLS LAST, partition_no DESC, msg_offset DESC, id DESC
)
