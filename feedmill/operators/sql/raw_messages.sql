-- The messages of the raw topic with their records, post times and reasons for rejection.
WITH parsed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at), $message_object AS body
    FROM raw_topic
),
decoded AS (
    SELECT *,
        body ->> 'id_str' AS id_str,
        body ->> 'text' AS text,
        body ->> 'created_at' AS created_at,
        body ->> 'hashtags' AS hashtags,
        body ->> 'user_id' AS user_id,
        body ->> 'user_name' AS user_name,
        TRY_CAST(regexp_extract(body -> 'retweet_count', '^-?\d+$') AS INTEGER) AS retweet_count,
        TRY_CAST(regexp_extract(body -> 'favorite_count', '^-?\d+$') AS INTEGER) AS favorite_count,
        body ->> 'lang' AS lang,
        created_at AS time_text
    FROM parsed
)
SELECT *,
    'raw_tweets' AS topic,
    nullif(regexp_extract(msg_key, '(?s)^raw_(.+)', 1), '') AS key_id,
    $post_time AS posted_at,
    CASE
        WHEN body IS NULL THEN 'malformed'
        WHEN id_str IS NULL THEN 'no_id'
        WHEN length(id_str) > 20 OR strlen(text) > 65535 OR length(created_at) > 50 OR length(hashtags) > 255
            OR length(user_id) > 20 OR length(user_name) > 50 OR length(lang) > 10 THEN 'too_long'
    END AS reason
FROM decoded
