WITH active AS (
    SELECT DISTINCT user_id, post_date, min(post_date) OVER (PARTITION BY user_id) AS first_date FROM $authored_rows
)
SELECT days.post_date,
    count(*) FILTER (active.post_date = days.post_date) AS daily_users,
    count(DISTINCT user_id) AS weekly_users,
    count(*) FILTER (first_date = days.post_date) AS new_users,
    daily_users / weekly_users AS stickiness
FROM (SELECT DISTINCT post_date FROM active) AS days
JOIN active ON active.post_date BETWEEN days.post_date - 6 AND days.post_date
GROUP BY days.post_date
