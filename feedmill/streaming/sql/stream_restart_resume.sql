WITH messages AS (
    SELECT *, CASE WHEN arrived_at < TIMESTAMP '2025-01-14 12:00:00' THEN 1 ELSE 2 END AS read_by
    FROM $analytics_messages
)
SELECT start_no,
    count(*) FILTER (read_by = start_no) AS messages_read,
    count(reason) FILTER (read_by = start_no) AS rejected,
    count(read_by) FILTER (reason IS NULL) AS rows_total,
    (sum(engagement) FILTER (reason IS NULL))::BIGINT AS total_engagement
FROM (VALUES (1), (2), (3)) AS starts (start_no)
LEFT JOIN messages ON read_by <= start_no
GROUP BY start_no
