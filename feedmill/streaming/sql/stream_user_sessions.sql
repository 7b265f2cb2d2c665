WITH firsts AS (
    SELECT * FROM $raw_messages
    WHERE id_str IS NOT NULL AND user_id IS NOT NULL AND posted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_str ORDER BY arrived_at, partition_no, msg_offset) = 1
),
gaps AS (SELECT *, posted_at - lag(posted_at) OVER (PARTITION BY user_id ORDER BY posted_at) AS gap FROM firsts),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 1800 SECOND) OVER (PARTITION BY user_id ORDER BY posted_at) AS session
    FROM gaps
)
SELECT user_id, min(posted_at) AS session_start, max(posted_at) AS session_end, count(*) AS post_count,
    sum(coalesce(retweet_count, 0)::BIGINT + coalesce(favorite_count, 0))::BIGINT AS total_engagement
FROM numbered
GROUP BY user_id, session
