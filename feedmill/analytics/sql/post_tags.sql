-- Each collected post with each of its distinct lower-cased tags.
SELECT id_str, lower(item) AS hashtag, bool_or(lower(item) = lower(hashtags[1])) AS is_first
FROM (SELECT id_str, hashtags, unnest(hashtags) AS item FROM posts)
WHERE id_str IS NOT NULL AND item <> ''
GROUP BY ALL
