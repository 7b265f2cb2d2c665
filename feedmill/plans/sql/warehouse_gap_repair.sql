SELECT *, (SELECT count(*) FROM (SELECT id_str FROM raw_tweets UNION SELECT tweet_id FROM processed_tweets)) AS table_rows
FROM (
    SELECT 'processed_tweets' AS table_name, id_str AS tweet_id, text, created_at, hashtags, NULL AS user_id, user_name,
        retweet_count, favorite_count, NULL AS lang
    FROM raw_tweets ANTI JOIN processed_tweets ON id_str = tweet_id
    UNION ALL
    SELECT 'raw_tweets', tweet_id, post.text, post."timestamp", post.hashtags,
        CASE WHEN count(DISTINCT seen.user_id) = 1 THEN min(seen.user_id) END, post."user", retweets, likes,
        CASE WHEN count(DISTINCT language) = 1 THEN min(language) END
    FROM processed_tweets AS post
    ANTI JOIN raw_tweets ON id_str = tweet_id
    LEFT JOIN analytics_data AS seen
        ON username = post."user" AND seen."timestamp" = post."timestamp" AND engagement = retweets::BIGINT + likes
    GROUP BY ALL
)
