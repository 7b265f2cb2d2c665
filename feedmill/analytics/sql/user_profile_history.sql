WITH marked AS (
    SELECT *, (lag(username) OVER posts = username AND lag(location) OVER posts = location) IS NOT TRUE AS is_start
    FROM $authored_rows
    WHERE username IS NOT NULL AND location IS NOT NULL
    WINDOW posts AS (PARTITION BY user_id ORDER BY posted_at, id)
),
numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY user_id ORDER BY posted_at, id) AS version FROM marked
)
SELECT user_id, version, username, location, min(posted_at) AS valid_from,
    lead(min(posted_at)) OVER (PARTITION BY user_id ORDER BY version) AS valid_to,
    valid_to IS NULL AS is_current, count(*) AS row_count
FROM numbered
GROUP BY user_id, version, username, location
