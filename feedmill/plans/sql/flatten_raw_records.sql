SELECT id_str, text, created_at, first_tag AS hashtags, "user".id_str AS user_id,
    "user".screen_name AS user_name, retweet_count, favorite_count, lang
FROM $publishable_posts
