SELECT location, count(*) AS user_count, sum(followers)::BIGINT AS total_followers,
    avg(engagement) AS avg_engagement
FROM analytics_data
GROUP BY location
