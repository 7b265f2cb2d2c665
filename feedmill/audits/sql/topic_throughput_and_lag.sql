WITH lags AS (
    SELECT *, date_trunc('hour', arrived_at) AS hour_start,
        floor((epoch_us(arrived_at) - epoch_us(posted_at)) / 1000000)::BIGINT AS lag
    FROM $all_messages
),
ranked AS (
    SELECT *, 100 * count(lag) OVER (PARTITION BY topic, hour_start ORDER BY lag)
        // count(lag) OVER (PARTITION BY topic, hour_start) AS reached
    FROM lags
)
SELECT topic, hour_start, count(*) AS messages, count(*) / 3600 AS messages_per_second,
    coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
    count(lag) AS timed_messages, count(*) FILTER (lag > 3600) AS late_messages,
    min(lag) FILTER (reached >= 50) AS median_lag, min(lag) FILTER (reached >= 95) AS p95_lag, max(lag) AS max_lag
FROM ranked
GROUP BY topic, hour_start
