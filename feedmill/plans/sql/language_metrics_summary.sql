SELECT language, count(*) AS tweet_count, avg(engagement) AS avg_engagement,
    sum(engagement)::BIGINT AS total_engagement
FROM analytics_data
GROUP BY language
