WITH counts AS (
    SELECT 'raw_tweets' AS table_name, (SELECT count(*) FROM raw_tweets) AS rows_before,
        count(*) AS messages, count(reason) AS rejected,
        count(DISTINCT id_str) FILTER (reason IS NULL AND id_str NOT IN (SELECT id_str FROM raw_tweets)) AS appended
    FROM $raw_messages
    UNION ALL
    SELECT 'processed_tweets', (SELECT count(*) FROM processed_tweets), count(*), count(reason),
        count(DISTINCT tweet_id) FILTER (reason IS NULL AND tweet_id NOT IN (SELECT tweet_id FROM processed_tweets))
    FROM $processed_messages
    UNION ALL
    SELECT 'analytics_data', (SELECT count(*) FROM analytics_data), count(*), count(reason), count(*) - count(reason)
    FROM $analytics_messages
)
SELECT table_name, rows_before, messages, rejected, messages - rejected - appended AS skipped, appended,
    rows_before + appended AS rows_after
FROM counts
