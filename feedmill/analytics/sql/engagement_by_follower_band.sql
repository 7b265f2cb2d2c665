WITH banded AS (
    SELECT engagement,
        coalesce(list_max([(10 ** p)::BIGINT FOR p IN range(10) IF 10 ** p <= followers]), 0) AS band_start
    FROM analytics_data
    WHERE followers >= 0 AND engagement >= 0
),
ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY band_start ORDER BY engagement)
        // count(*) OVER (PARTITION BY band_start) AS reached
    FROM banded
)
SELECT band_start, count(*) AS tweet_count, avg(engagement) AS avg_engagement,
    min(engagement) FILTER (reached >= 25) AS p25, min(engagement) FILTER (reached >= 50) AS p50,
    min(engagement) FILTER (reached >= 90) AS p90, min(engagement) FILTER (reached >= 99) AS p99,
    max(engagement) AS max_engagement
FROM ranked
GROUP BY band_start
