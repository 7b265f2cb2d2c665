-- The analytics table with the instant and UTC date of each row, which are null for an unreadable time.
SELECT *, $post_time AS posted_at, posted_at::DATE AS post_date
FROM (SELECT *, "timestamp" AS time_text FROM analytics_data)
