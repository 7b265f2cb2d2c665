WITH stored AS (
    SELECT posted_at, engagement, false AS streamed FROM $timed_analytics
    UNION ALL SELECT posted_at, engagement, true FROM $analytics_messages WHERE reason IS NULL
)
SELECT posted_at::DATE AS post_date, count(*) AS row_count, count(*) FILTER (streamed) AS streamed_rows,
    min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at,
    count(*) FILTER (posted_at >= TIMESTAMP '2025-01-15 23:00:00') AS recent_rows,
    (sum(engagement) FILTER (posted_at >= TIMESTAMP '2025-01-15 23:00:00'))::BIGINT AS recent_engagement
FROM stored
GROUP BY post_date
