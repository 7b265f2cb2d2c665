-- The raw table with the instant and UTC date of each post, which are null for an unreadable time.
SELECT *, $post_time AS posted_at, posted_at::DATE AS post_date
FROM (SELECT *, created_at AS time_text FROM raw_tweets)
