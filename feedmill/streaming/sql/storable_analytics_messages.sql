-- What the analytics ingest stores, but for the generated ids.
SELECT "timestamp", user_id, username, followers, engagement, language, location, partition_no, msg_offset
FROM $analytics_messages
WHERE reason IS NULL
