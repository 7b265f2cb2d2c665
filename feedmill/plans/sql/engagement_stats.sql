SELECT avg(retweets) AS avg_retweets, max(retweets) AS max_retweets, avg(likes) AS avg_likes, max(likes) AS max_likes
FROM processed_tweets
