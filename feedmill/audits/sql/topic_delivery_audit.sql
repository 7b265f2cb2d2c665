SELECT key_id AS tweet_id,
    count(*) FILTER (topic = 'raw_tweets') AS raw_messages,
    count(*) FILTER (topic = 'processed_tweets') AS processed_messages,
    count(*) FILTER (topic = 'analytics') AS analytics_messages,
    CASE WHEN count(DISTINCT topic) < 3 THEN 'missing' ELSE 'repeated' END AS status,
    min(arrived_at) AS first_arrival,
    max(arrived_at) AS last_arrival
FROM $all_messages
WHERE key_id IS NOT NULL
GROUP BY key_id
HAVING count(*) <> 3 OR count(DISTINCT topic) <> 3
