-- The fields of each topic's record, and those of them that are ints.
SELECT * FROM (VALUES
    (
        'raw_tweets',
        ['id_str', 'text', 'created_at', 'hashtags', 'user_id', 'user_name', 'retweet_count', 'favorite_count', 'lang'],
        ['retweet_count', 'favorite_count']
    ),
    (
        'processed_tweets',
        ['tweet_id', 'text', 'user', 'hashtags', 'timestamp', 'retweets', 'likes'],
        ['retweets', 'likes']
    ),
    (
        'analytics',
        ['timestamp', 'user_id', 'username', 'followers', 'engagement', 'language', 'location'],
        ['followers', 'engagement']
    )
) AS records (topic, fields, int_fields)
