SELECT grouping(post_date, language, location) AS level, post_date, language, location, count(*) AS tweet_count,
    count(DISTINCT user_id) AS author_count, sum(engagement)::BIGINT AS total_engagement,
    avg(engagement) AS avg_engagement
FROM $timed_analytics
GROUP BY CUBE (post_date, language, location)
HAVING count(*) > 0
