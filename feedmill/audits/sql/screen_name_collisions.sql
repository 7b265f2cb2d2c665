WITH uses AS (
    SELECT lower(username) AS name, username, user_id,
        count(*) OVER (PARTITION BY lower(username), user_id) AS author_rows
    FROM analytics_data
    WHERE user_id IS NOT NULL AND username IS NOT NULL
)
SELECT name, count(DISTINCT user_id) AS author_count, count(DISTINCT username) AS spelling_count,
    count(*) AS tweet_count, first(user_id ORDER BY author_rows DESC, user_id) AS main_user_id,
    max(author_rows) / count(*) AS main_share
FROM uses
GROUP BY name
HAVING author_count >= 2
