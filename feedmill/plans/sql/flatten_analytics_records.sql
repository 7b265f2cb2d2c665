SELECT created_at AS "timestamp", "user".id_str AS user_id, "user".screen_name AS username,
    "user".followers_count AS followers, engagement, lang AS language, place AS location
FROM $publishable_posts
