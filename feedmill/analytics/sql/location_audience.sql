WITH authors AS (
    SELECT * FROM $authored_rows
    WHERE followers >= 0
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY posted_at DESC, id DESC) = 1
)
SELECT location, count(*) AS author_count, sum(followers)::BIGINT AS total_followers,
    sum(followers) / nullif(sum(sum(followers)) OVER (), 0) AS follower_share,
    first(user_id ORDER BY followers DESC, user_id) AS top_user_id
FROM authors
GROUP BY location
