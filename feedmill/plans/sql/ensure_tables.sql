WITH described AS (
    SELECT 'raw_tweets' AS table_name, row_number() OVER () AS position, *,
        (SELECT count(*) FROM raw_tweets) AS row_count
    FROM (DESCRIBE raw_tweets)
    UNION ALL
    SELECT 'processed_tweets', row_number() OVER (), *, (SELECT count(*) FROM processed_tweets)
    FROM (DESCRIBE processed_tweets)
    UNION ALL
    SELECT 'analytics_data', row_number() OVER (), *, (SELECT count(*) FROM analytics_data)
    FROM (DESCRIBE analytics_data)
)
SELECT table_name, column_name, position,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
    position = 1 AS is_key,
    row_count
FROM described
