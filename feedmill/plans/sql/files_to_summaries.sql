WITH published AS (
    SELECT *, CASE WHEN len(hashtags) > 0 THEN hashtags[1] ELSE 'NoHashtag' END AS first_tag
    FROM $file_posts
    WHERE publishable AND coalesce(length(created_at), 0) <= 50
),
processed AS (
    SELECT * FROM published
    WHERE (length(id_str) > 20 OR strlen(text) > 65535 OR length(screen_name) > 50 OR length(first_tag) > 255)
        IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY id_str ORDER BY written_at, file_name, position) = 1
),
analytics AS (
    SELECT * FROM published
    WHERE (length(user_id) > 20 OR length(screen_name) > 50 OR length(lang) > 10 OR length(location) > 100)
        IS NOT TRUE
)
SELECT 'user' AS summary, screen_name AS name, count(*) AS row_count,
    sum(followers_count)::BIGINT AS total_followers, avg(followers_count) AS avg_followers,
    sum(engagement)::BIGINT AS total_engagement
FROM analytics GROUP BY screen_name
UNION ALL BY NAME
SELECT 'language' AS summary, lang AS name, count(*) AS row_count,
    avg(engagement) AS avg_engagement, sum(engagement)::BIGINT AS total_engagement
FROM analytics GROUP BY lang
UNION ALL BY NAME
SELECT 'hashtag' AS summary, first_tag AS name, count(*) AS row_count,
    avg(retweet_count) AS avg_retweets, avg(favorite_count) AS avg_likes
FROM processed GROUP BY first_tag
