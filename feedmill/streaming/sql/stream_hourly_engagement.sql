SELECT date_trunc('hour', posted_at) AS window_start, language,
    count(*) FILTER (NOT late) AS tweet_count,
    count(*) FILTER (late) AS late_count,
    (sum(engagement) FILTER (NOT late))::BIGINT AS total_engagement,
    avg(engagement) FILTER (NOT late) AS avg_engagement
FROM (SELECT *, arrived_at > posted_at + INTERVAL 3600 SECOND AS late FROM $analytics_messages)
WHERE posted_at IS NOT NULL
GROUP BY ALL
