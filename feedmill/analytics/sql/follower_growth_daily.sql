WITH closing AS (
    SELECT user_id, post_date, last(followers ORDER BY posted_at, id) AS followers
    FROM $authored_rows
    WHERE followers >= 0
    GROUP BY user_id, post_date
)
SELECT *, lag(post_date) OVER days AS previous_date,
    followers::BIGINT - lag(followers) OVER days AS follower_change,
    follower_change / nullif(lag(followers) OVER days, 0) AS growth_rate
FROM closing
WINDOW days AS (PARTITION BY user_id ORDER BY post_date)
