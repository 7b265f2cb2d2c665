WITH located AS (
    SELECT id_str, hashtags, coalesce(nullif("user".location, ''), 'Unknown') AS location
    FROM posts
    WHERE id_str IS NOT NULL AND "user" IS NOT NULL
),
totals AS (SELECT location, count(DISTINCT id_str) AS all_posts FROM located GROUP BY location),
counts AS (
    SELECT location, lower(item) AS hashtag, count(DISTINCT id_str) AS post_count
    FROM (SELECT *, unnest(hashtags) AS item FROM located)
    WHERE item <> ''
    GROUP BY ALL
)
SELECT location, row_number() OVER (PARTITION BY location ORDER BY post_count DESC, hashtag) AS position,
    hashtag, post_count, post_count / all_posts AS share
FROM counts JOIN totals USING (location)
QUALIFY position <= 3
