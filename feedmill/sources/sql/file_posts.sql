-- The elements of all well-formed post files as typed posts.
WITH arrays AS (
    SELECT file_name, written_at,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN body -> '$[*]' END END AS items
    FROM post_files
),
elements AS (SELECT *, unnest(items) AS post, generate_subscripts(items, 1) AS position FROM arrays)
SELECT file_name, written_at, position,
    post ->> '$.id_str' AS id_str,
    post ->> '$.text' AS text,
    post ->> '$.created_at' AS created_at,
    CASE WHEN json_type(post, '$.hashtags') = 'ARRAY' THEN post ->> '$.hashtags[*]' END AS hashtags,
    coalesce(json_type(post, '$.user') = 'OBJECT', false) AS has_user,
    post ->> '$.user.id_str' AS user_id,
    post ->> '$.user.screen_name' AS screen_name,
    post ->> '$.user.name' AS name,
    TRY_CAST(regexp_extract(post -> '$.user.followers_count', '^-?\d+$') AS INTEGER) AS followers_count,
    post ->> '$.user.location' AS location,
    TRY_CAST(regexp_extract(post -> '$.retweet_count', '^-?\d+$') AS INTEGER) AS retweet_count,
    TRY_CAST(regexp_extract(post -> '$.favorite_count', '^-?\d+$') AS INTEGER) AS favorite_count,
    post ->> '$.lang' AS lang,
    TRY_CAST(retweet_count::BIGINT + favorite_count AS INTEGER) AS engagement,
    id_str IS NOT NULL AND has_user AND engagement IS NOT NULL AS publishable
FROM elements
