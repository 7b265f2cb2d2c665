SELECT hashtags, count(*) AS usage_count, avg(retweets) AS avg_retweets, avg(likes) AS avg_likes
FROM processed_tweets
GROUP BY hashtags
