SELECT count(DISTINCT username) AS unique_users, count(DISTINCT language) AS unique_languages,
    avg(engagement) AS avg_engagement, max(engagement) AS max_engagement
FROM analytics_data
