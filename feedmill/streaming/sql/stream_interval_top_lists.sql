WITH processed AS $processed_messages,
analytics AS $analytics_messages,
amounts AS (
    SELECT arrived_at, 'user_posts' AS report, "user" AS name, 1 AS amount FROM processed
    UNION ALL SELECT arrived_at, 'hashtag_posts', hashtags, 1 FROM processed
    UNION ALL SELECT arrived_at, 'location_followers', location, followers FROM analytics
    UNION ALL SELECT arrived_at, 'user_engagement', username, engagement FROM analytics
),
totals AS (
    SELECT date_trunc('hour', arrived_at) AS interval_start, report, name, sum(amount)::BIGINT AS measure
    FROM amounts
    GROUP BY ALL
)
SELECT interval_start, report,
    row_number() OVER (PARTITION BY interval_start, report ORDER BY measure DESC NULLS LAST, name NULLS LAST)
        AS position,
    name, measure
FROM totals
QUALIFY position <= 20
