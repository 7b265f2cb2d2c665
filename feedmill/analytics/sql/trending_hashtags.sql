WITH hourly AS (
    SELECT date_trunc('hour', $post_time) AS hour_start, lower(hashtags) AS hashtag, count(*) AS post_count
    FROM (SELECT *, "timestamp" AS time_text FROM processed_tweets)
    WHERE hashtags NOT IN ('', 'NoHashtag') AND hour_start IS NOT NULL
    GROUP BY ALL
),
scored AS (
    SELECT now.*, coalesce(sum(past.post_count), 0)::BIGINT AS prior_count,
        24 * now.post_count / (prior_count + 24) AS score
    FROM hourly AS now
    LEFT JOIN hourly AS past ON past.hashtag = now.hashtag
        AND past.hour_start BETWEEN now.hour_start - INTERVAL 24 HOUR AND now.hour_start - INTERVAL 1 HOUR
    WHERE now.post_count >= 2
    GROUP BY now.hour_start, now.hashtag, now.post_count
)
SELECT hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY score DESC, post_count DESC, hashtag) AS position,
    hashtag, post_count, prior_count, score
FROM scored
QUALIFY position <= 5
