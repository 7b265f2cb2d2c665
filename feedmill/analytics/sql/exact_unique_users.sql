-- The true figures that approx_unique_users estimates.
SELECT ['day_language', 'day', 'language', 'all'][grouping(post_date, language) + 1] AS level, post_date, language,
    count(*) AS tweet_count, count(DISTINCT user_id) AS unique_users
FROM $authored_rows
GROUP BY CUBE (post_date, language)
