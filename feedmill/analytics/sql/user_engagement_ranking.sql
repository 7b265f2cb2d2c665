WITH authors AS (
    SELECT user_id, count(*) AS post_count,
        sum(coalesce(retweet_count, 0)::BIGINT + coalesce(favorite_count, 0))::BIGINT AS total_engagement
    FROM raw_tweets
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT *, row_number() OVER ranking AS position,
    (sum(total_engagement) OVER ranking)::BIGINT AS running_engagement,
    running_engagement / nullif(sum(total_engagement) OVER (), 0) AS running_share
FROM authors
WINDOW ranking AS (ORDER BY total_engagement DESC, user_id)
