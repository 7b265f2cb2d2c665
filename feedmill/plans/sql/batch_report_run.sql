SELECT 'basic' AS section, * FROM $basic_statistics
UNION ALL BY NAME
SELECT 'users' AS section, * RENAME (username AS name, tweet_count AS row_count) FROM $top_users
UNION ALL BY NAME
SELECT 'languages' AS section, * RENAME (language AS name, tweet_count AS row_count) FROM $top_languages
UNION ALL BY NAME
SELECT 'locations' AS section, * RENAME (location AS name, user_count AS row_count) FROM $top_locations
UNION ALL BY NAME
SELECT 'engagement' AS section, 1 AS position, * FROM $engagement_stats
UNION ALL BY NAME
SELECT 'hashtags' AS section, * RENAME (hashtags AS name, usage_count AS row_count) FROM $top_hashtags
