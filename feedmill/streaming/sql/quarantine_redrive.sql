WITH messages AS (FROM $message_posts),
-- The mends, read as topics whose keys are the mends' ids.
mends AS (
    WITH raw_topic AS (SELECT *, mended_at AS arrived_at, mend_id::VARCHAR AS msg_key FROM raw_mends),
    processed_topic AS (SELECT *, mended_at AS arrived_at, mend_id::VARCHAR AS msg_key FROM processed_mends),
    analytics_topic AS (SELECT *, mended_at AS arrived_at, mend_id::VARCHAR AS msg_key FROM analytics_mends)
    SELECT *, row_number() OVER (ORDER BY arrived_at, msg_key::BIGINT) AS place FROM $message_posts
),
quarantine AS (SELECT topic, partition_no, msg_offset, reason FROM messages WHERE reason IS NOT NULL),
tried AS (
    FROM mends SEMI JOIN quarantine USING (topic, partition_no, msg_offset)
    QUALIFY coalesce(place <= min(place) FILTER (reason IS NULL) OVER (PARTITION BY topic, partition_no, msg_offset), true)
),
-- The row of each post: from the table, else from its first message, else from its first mend.
stored AS (
    FROM (
        SELECT 'raw_tweets' AS topic, -1 AS place, id_str AS tweet_id, user_name AS author, created_at,
            retweet_count::BIGINT + favorite_count AS engagement FROM raw_tweets
        UNION ALL SELECT 'processed_tweets', -1, tweet_id, "user", "timestamp", retweets::BIGINT + likes FROM processed_tweets
        UNION ALL BY NAME SELECT *, 0 AS place FROM messages WHERE reason IS NULL AND tweet_id IS NOT NULL
        UNION ALL BY NAME FROM tried WHERE reason IS NULL
    )
    QUALIFY tweet_id IS NULL
        OR row_number() OVER (PARTITION BY topic, tweet_id ORDER BY place, arrived_at, partition_no, msg_offset) = 1
),
released AS (
    SELECT tried.topic, tried.partition_no, tried.msg_offset, if(stored.place = tried.place, 'stored', 'duplicate') AS outcome,
        stored.tweet_id, stored.author, stored.created_at, stored.engagement
    FROM tried JOIN stored ON tried.topic = stored.topic
        AND coalesce(tried.tweet_id, tried.place::VARCHAR) = coalesce(stored.tweet_id, stored.place::VARCHAR)
    WHERE tried.reason IS NULL
),
tallies AS (SELECT topic, partition_no, msg_offset, count(*) AS tries, arg_max(reason, place) AS latest FROM tried GROUP BY ALL),
sizes AS (
    SELECT topic, count(*) AS size FROM (
        SELECT topic FROM stored
        UNION ALL SELECT 'analytics' FROM analytics_data
        UNION ALL SELECT topic FROM messages WHERE topic = 'analytics' AND reason IS NULL
    ) GROUP BY topic
)
SELECT topic, partition_no, msg_offset, reason, coalesce(tries, 0) AS attempts, coalesce(outcome, 'quarantined') AS outcome,
    CASE WHEN released.outcome IS NULL THEN coalesce(latest, reason) END AS last_reason,
    tweet_id, author, created_at, engagement, coalesce(size, 0) AS table_rows
FROM quarantine
LEFT JOIN tallies USING (topic, partition_no, msg_offset)
LEFT JOIN released USING (topic, partition_no, msg_offset)
LEFT JOIN sizes USING (topic)
