SELECT language, avg(engagement) AS avg_engagement, sum(engagement)::BIGINT AS total_engagement
FROM $analytics_messages
GROUP BY language
