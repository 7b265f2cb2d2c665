-- The messages of the analytics topic with their records, post times and reasons for rejection.
WITH parsed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at), $message_object AS body
    FROM analytics_topic
),
decoded AS (
    SELECT *,
        body ->> 'timestamp' AS "timestamp",
        body ->> 'user_id' AS user_id,
        body ->> 'username' AS username,
        TRY_CAST(regexp_extract(body -> 'followers', '^-?\d+$') AS INTEGER) AS followers,
        TRY_CAST(regexp_extract(body -> 'engagement', '^-?\d+$') AS INTEGER) AS engagement,
        body ->> 'language' AS language,
        body ->> 'location' AS location,
        "timestamp" AS time_text
    FROM parsed
)
SELECT *,
    'analytics' AS topic,
    nullif(regexp_extract(msg_key, '(?s)^analytics_(.+)', 1), '') AS key_id,
    $post_time AS posted_at,
    CASE
        WHEN body IS NULL THEN 'malformed'
        WHEN length("timestamp") > 50 OR length(user_id) > 20 OR length(username) > 50
            OR length(language) > 10 OR length(location) > 100 THEN 'too_long'
    END AS reason
FROM decoded
