SELECT id_str AS tweet_id, text, p."user".screen_name AS "user", first_tag AS hashtags,
    created_at AS "timestamp", retweet_count AS retweets, favorite_count AS likes
FROM $publishable_posts AS p
