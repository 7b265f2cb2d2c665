WITH weeks AS (SELECT DISTINCT user_id, date_trunc('week', post_date)::DATE AS week FROM $authored_rows),
members AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks
    GROUP BY user_id
)
SELECT cohort_week, (week - cohort_week) // 7 AS week_no, count(*) AS active_users, cohort_size,
    count(*) / cohort_size AS retention
FROM weeks JOIN members USING (user_id)
GROUP BY cohort_week, week_no, cohort_size
