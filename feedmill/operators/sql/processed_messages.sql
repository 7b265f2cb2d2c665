-- The messages of the processed topic with their records, post times and reasons for rejection.
WITH parsed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at), $message_object AS body
    FROM processed_topic
),
decoded AS (
    SELECT *,
        body ->> 'tweet_id' AS tweet_id,
        body ->> 'text' AS text,
        body ->> 'user' AS "user",
        body ->> 'hashtags' AS hashtags,
        body ->> 'timestamp' AS "timestamp",
        TRY_CAST(regexp_extract(body -> 'retweets', '^-?\d+$') AS INTEGER) AS retweets,
        TRY_CAST(regexp_extract(body -> 'likes', '^-?\d+$') AS INTEGER) AS likes,
        "timestamp" AS time_text
    FROM parsed
)
SELECT *,
    'processed_tweets' AS topic,
    nullif(regexp_extract(msg_key, '(?s)^proc_(.+)', 1), '') AS key_id,
    $post_time AS posted_at,
    CASE
        WHEN body IS NULL THEN 'malformed'
        WHEN tweet_id IS NULL THEN 'no_id'
        WHEN length(tweet_id) > 20 OR strlen(text) > 65535 OR length("user") > 50 OR length(hashtags) > 255
            OR length("timestamp") > 50 THEN 'too_long'
    END AS reason
FROM decoded
