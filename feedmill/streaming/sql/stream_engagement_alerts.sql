WITH history AS (
    SELECT user_id, count(engagement) AS history_rows, avg(engagement) AS history_avg, max(engagement) AS history_max
    FROM analytics_data
    GROUP BY user_id
)
SELECT partition_no, msg_offset, user_id, username, engagement, history_rows, history_avg, history_max
FROM $analytics_messages JOIN history USING (user_id)
WHERE history_rows >= 5 AND engagement > history_max
