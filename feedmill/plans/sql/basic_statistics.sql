SELECT 1 AS position, 'tweets' AS name, count(*) AS row_count FROM raw_tweets
UNION ALL SELECT 2, 'users', count(*) FROM (SELECT DISTINCT username FROM analytics_data)
UNION ALL SELECT 3, 'languages', count(*) FROM (SELECT DISTINCT language FROM analytics_data)
UNION ALL SELECT 4, 'locations', count(*) FROM (SELECT DISTINCT location FROM analytics_data)
