WITH modes AS (
    SELECT 'batch' AS mode, count(*) AS tweet_count, min(posted_at) AS start_time, max(posted_at) AS end_time
    FROM $timed_analytics
    UNION ALL
    SELECT 'streaming', count(*), min(posted_at), max(posted_at) FROM $recent_posts
)
SELECT *,
    coalesce(epoch(end_time) - epoch(start_time), 0) AS processing_time,
    tweet_count / nullif(processing_time, 0) AS throughput
FROM modes
