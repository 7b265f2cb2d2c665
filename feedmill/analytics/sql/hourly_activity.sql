WITH posts AS (SELECT * FROM $timed_raw WHERE posted_at IS NOT NULL),
calendar AS (SELECT post_date + to_hours(unnest(range(24))) AS hour_start FROM (SELECT DISTINCT post_date FROM posts)),
hours AS (
    SELECT hour_start, count(id_str) AS post_count, count(DISTINCT user_id) AS author_count,
        sum(coalesce(retweet_count, 0)::BIGINT + coalesce(favorite_count, 0))::BIGINT AS total_engagement
    FROM calendar LEFT JOIN posts ON date_trunc('hour', posted_at) = hour_start
    GROUP BY hour_start
)
SELECT *,
    sum(post_count) OVER (ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING) / 24 AS moving_avg_posts,
    (sum(post_count) OVER (ORDER BY hour_start))::BIGINT AS running_posts
FROM hours
