WITH latest AS (
    SELECT tweet_id,
        arg_max(retweets, (arrived_at, partition_no, msg_offset)) AS new_retweets,
        arg_max(likes, (arrived_at, partition_no, msg_offset)) AS new_likes
    FROM $processed_messages
    WHERE reason IS NULL
    GROUP BY tweet_id
),
originals AS (
    SELECT *, false AS is_new FROM processed_tweets
    UNION ALL
    SELECT *, true FROM $stream_processed_ingest ANTI JOIN processed_tweets USING (tweet_id)
)
SELECT tweet_id, text, "user", hashtags, "timestamp",
    coalesce(new_retweets, o.retweets) AS retweets,
    coalesce(new_likes, o.likes) AS likes,
    CASE
        WHEN is_new THEN 'inserted'
        WHEN coalesce(new_retweets, o.retweets) IS DISTINCT FROM o.retweets
            OR coalesce(new_likes, o.likes) IS DISTINCT FROM o.likes THEN 'updated'
        ELSE 'unchanged'
    END AS status
FROM originals AS o LEFT JOIN latest USING (tweet_id)
