SELECT username, count(*) AS tweet_count, sum(followers)::BIGINT AS total_followers,
    avg(followers) AS avg_followers, sum(engagement)::BIGINT AS total_engagement
FROM analytics_data
GROUP BY username
