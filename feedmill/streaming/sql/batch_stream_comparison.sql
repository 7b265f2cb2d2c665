WITH live AS (SELECT hashtags, count(*) AS posts, avg(likes) AS likes FROM $processed_messages GROUP BY hashtags),
stored AS (SELECT hashtags, count(*) AS posts, avg(likes) AS likes FROM $stream_processed_ingest GROUP BY hashtags)
SELECT live.hashtags, live.posts AS stream_count, coalesce(stored.posts, 0) AS batch_count,
    stream_count - batch_count AS surplus, live.likes AS stream_avg_likes, stored.likes AS batch_avg_likes
FROM live LEFT JOIN stored ON live.hashtags IS NOT DISTINCT FROM stored.hashtags
