WITH firsts AS (
    SELECT * FROM $processed_messages
    WHERE tweet_id IS NOT NULL AND posted_at IS NOT NULL AND hashtags NOT IN ('', 'NoHashtag')
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY arrived_at, partition_no, msg_offset) = 1
)
SELECT time_bucket(INTERVAL 15 MINUTE, posted_at) - to_minutes(15 * back) AS window_start,
    lower(hashtags) AS hashtag, count(*) AS post_count, sum(likes)::BIGINT AS total_likes
FROM (SELECT *, unnest(range(4)) AS back FROM firsts)
GROUP BY ALL
