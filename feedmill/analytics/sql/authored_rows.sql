-- The analytics rows that have an author and a readable time.
SELECT * FROM $timed_analytics WHERE user_id IS NOT NULL AND posted_at IS NOT NULL
