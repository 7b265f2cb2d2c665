WITH compared AS (
    SELECT r.id_str, p.tweet_id,
        concat_ws(',',
            CASE WHEN r.text IS DISTINCT FROM p.text THEN 'text' END,
            CASE WHEN r.user_name IS DISTINCT FROM p."user" THEN 'user' END,
            CASE WHEN r.hashtags IS DISTINCT FROM p.hashtags THEN 'hashtags' END,
            CASE WHEN r.created_at IS DISTINCT FROM p."timestamp" THEN 'timestamp' END,
            CASE WHEN r.retweet_count IS DISTINCT FROM p.retweets THEN 'retweets' END,
            CASE WHEN r.favorite_count IS DISTINCT FROM p.likes THEN 'likes' END
        ) AS unequal,
        r.retweet_count::BIGINT + r.favorite_count AS raw_engagement,
        p.retweets::BIGINT + p.likes AS processed_engagement
    FROM raw_tweets AS r FULL JOIN processed_tweets AS p ON r.id_str = p.tweet_id
)
SELECT coalesce(id_str, c.tweet_id) AS tweet_id,
    CASE WHEN c.tweet_id IS NULL THEN 'raw_only' WHEN id_str IS NULL THEN 'processed_only' ELSE 'differs' END
        AS status,
    CASE WHEN status = 'differs' THEN unequal END AS differing_fields,
    raw_engagement, processed_engagement
FROM compared AS c
WHERE status <> 'differs' OR unequal <> ''
