SELECT id_str, text, created_at, hashtags, "user" IS NOT NULL AS has_user, "user".id_str AS user_id,
    "user".screen_name, "user".name, "user".followers_count, "user".location, retweet_count, favorite_count, lang
FROM posts
