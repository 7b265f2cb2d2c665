WITH sightings AS (
    SELECT user_id, user_name AS name, posted_at FROM $timed_raw WHERE user_id IS NOT NULL
    UNION ALL SELECT user_id, username, posted_at FROM $timed_analytics WHERE user_id IS NOT NULL
),
erased AS (SELECT user_id FROM sightings GROUP BY user_id HAVING max(posted_at) < TIMESTAMP '2024-12-30'),
erased_names AS (SELECT name FROM sightings GROUP BY name HAVING bool_and(user_id IN (FROM erased))),
raw AS (FROM raw_tweets ANTI JOIN erased USING (user_id)),
analytics AS (FROM analytics_data ANTI JOIN erased USING (user_id)),
processed AS (
    FROM processed_tweets
    WHERE CASE WHEN tweet_id IN (SELECT id_str FROM raw_tweets) THEN tweet_id IN (SELECT id_str FROM raw)
        ELSE NOT EXISTS (FROM erased_names WHERE name = processed_tweets."user") END
)
SELECT table_name, rows_before, rows_after, total_after::BIGINT AS total_after FROM (
    SELECT 'raw_tweets', (SELECT count(*) FROM raw_tweets), count(*), sum(favorite_count) FROM raw
    UNION ALL SELECT 'processed_tweets', (SELECT count(*) FROM processed_tweets), count(*), sum(likes) FROM processed
    UNION ALL SELECT 'analytics_data', (SELECT count(*) FROM analytics_data), count(*), sum(engagement) FROM analytics
    UNION ALL SELECT 'user_metrics_summary', (SELECT count(DISTINCT [username]) FROM analytics_data),
        count(DISTINCT [username]), sum(engagement) FROM analytics
    UNION ALL SELECT 'hashtag_metrics_summary', (SELECT count(DISTINCT [hashtags]) FROM processed_tweets),
        count(DISTINCT [hashtags]), sum(1) FROM processed
    UNION ALL SELECT 'language_metrics_summary', (SELECT count(DISTINCT [language]) FROM analytics_data),
        count(DISTINCT [language]), sum(engagement) FROM analytics
) AS account (table_name, rows_before, rows_after, total_after)
