WITH observations AS (
    FROM $timed_analytics
    WHERE user_id IS NOT NULL AND posted_at IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY user_id, posted_at)
)
SELECT id_str, post.user_id, post.posted_at, hashtags, lang, retweet_count::BIGINT + favorite_count AS engagement,
    seen.id AS analytics_id, seen.posted_at AS observed_at, followers, location
FROM $timed_raw AS post
ASOF LEFT JOIN observations AS seen ON post.user_id = seen.user_id AND post.posted_at >= seen.posted_at
