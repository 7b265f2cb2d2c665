-- The collected posts that can be published, with the values that their records derive.
SELECT *,
    CASE WHEN len(hashtags) > 0 THEN hashtags[1] ELSE 'NoHashtag' END AS first_tag,
    coalesce(nullif("user".location, ''), 'Unknown') AS place,
    TRY_CAST(retweet_count::BIGINT + favorite_count AS INTEGER) AS engagement
FROM posts
WHERE id_str IS NOT NULL AND "user" IS NOT NULL AND engagement IS NOT NULL
