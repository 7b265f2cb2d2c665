SELECT hashtags, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, hashtags NULLS LAST) AS position
FROM $processed_messages
GROUP BY hashtags
