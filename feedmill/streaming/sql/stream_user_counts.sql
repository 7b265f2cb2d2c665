SELECT "user", count(*) AS tweet_count FROM $processed_messages GROUP BY "user"
