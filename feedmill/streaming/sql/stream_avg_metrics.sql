SELECT count(*) AS messages, avg(retweets) AS avg_retweets, avg(likes) AS avg_likes FROM $processed_messages
