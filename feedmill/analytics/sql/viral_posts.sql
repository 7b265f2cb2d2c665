SELECT id_str, user_id, posted_at, engagement,
    count(*) OVER baseline AS baseline_posts, avg(engagement) OVER baseline AS baseline_avg
FROM (SELECT *, retweet_count::BIGINT + favorite_count AS engagement FROM $timed_raw)
WHERE posted_at IS NOT NULL AND user_id IS NOT NULL AND engagement IS NOT NULL
WINDOW baseline AS (PARTITION BY user_id ORDER BY posted_at, id_str ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_posts >= 5 AND engagement >= 100 AND engagement * baseline_posts >= 10 * sum(engagement) OVER baseline
