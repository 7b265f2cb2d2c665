WITH counted AS (
    SELECT *,
        count(*) OVER equal_rows AS copies,
        (
            SELECT count(*) FROM raw_tweets AS r
            WHERE r.user_id = a.user_id AND r.created_at = a."timestamp"
                AND r.retweet_count::BIGINT + r.favorite_count = a.engagement
        ) AS raw_posts,
        row_number() OVER (equal_rows ORDER BY id) AS place
    FROM analytics_data AS a
    WHERE coalesce("timestamp", user_id, username, followers::VARCHAR, engagement::VARCHAR, language, location)
        IS NOT NULL
    WINDOW equal_rows AS (PARTITION BY "timestamp", user_id, username, followers, engagement, language, location)
)
SELECT * EXCLUDE (place) FROM counted WHERE place <= greatest(raw_posts, 1)
