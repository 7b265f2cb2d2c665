WITH scored AS (
    SELECT *, ln(1.0 + engagement) - avg(ln(1.0 + engagement)) OVER (PARTITION BY user_id) AS excess
    FROM $authored_rows
    WHERE engagement >= 0
)
SELECT language, isodow(post_date) AS weekday, hour(posted_at) AS hour_of_day, count(*) AS tweet_count,
    avg(engagement) AS avg_engagement, exp(avg(excess)) AS uplift
FROM scored
GROUP BY ALL
