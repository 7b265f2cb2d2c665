SELECT id, posted_at, user_id, username, followers, engagement, language, location
FROM $timed_analytics
WHERE posted_at >= TIMESTAMP '2025-01-13 00:00:00' - INTERVAL 1 HOUR
