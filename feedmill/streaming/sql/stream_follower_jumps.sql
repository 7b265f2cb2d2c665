WITH fresh AS (
    SELECT * FROM $analytics_messages
    WHERE user_id IS NOT NULL AND followers >= 0 AND posted_at IS NOT NULL
    QUALIFY (posted_at > max(posted_at) OVER (
        PARTITION BY user_id ORDER BY arrived_at, partition_no, msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT FALSE
)
SELECT user_id, posted_at, lag(followers) OVER (PARTITION BY user_id ORDER BY posted_at) AS previous_followers,
    followers, followers::BIGINT - previous_followers AS follower_change
FROM fresh
QUALIFY abs(follower_change) >= 10 AND abs(follower_change) * 10 >= previous_followers
