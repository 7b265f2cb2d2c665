WITH cells AS (
    SELECT 'raw_tweets' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_tweets) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'processed_tweets', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM processed_tweets) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'analytics_data', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM analytics_data) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
measured AS (
    SELECT *, CASE WHEN data_type = 'string' THEN length(cell) ELSE TRY_CAST(cell AS BIGINT) END AS size
    FROM $ensure_tables LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name, row_count, row_count - count(cell) AS null_count,
    count(*) FILTER (cell = '') AS empty_count, count(DISTINCT cell) AS distinct_count,
    min(size) AS min_value, max(size) AS max_value
FROM measured
GROUP BY table_name, column_name, row_count
