-- The true figures that stream_approx_hashtag_authors estimates.
SELECT posted_at::DATE AS post_date, lower(hashtags) AS hashtag, count(*) AS messages,
    count(DISTINCT user_id) AS unique_authors
FROM $raw_messages
WHERE user_id IS NOT NULL AND posted_at IS NOT NULL AND hashtags NOT IN ('', 'NoHashtag')
GROUP BY ALL
