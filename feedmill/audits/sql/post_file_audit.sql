WITH entries AS (
    SELECT *, row_number() OVER (PARTITION BY publishable, id_str ORDER BY written_at, file_name, position) AS copy
    FROM $file_posts
),
counts AS (
    SELECT file_name, count(*) AS total, count_if(publishable) AS good, count_if(publishable AND copy > 1) AS again
    FROM entries
    GROUP BY file_name
)
SELECT file_name,
    CASE WHEN NOT json_valid(body) THEN 'broken' WHEN json_type(body) = 'ARRAY' THEN 'ok' ELSE 'broken' END AS status,
    strlen(body) AS size_bytes,
    coalesce(total, 0) AS total_posts,
    coalesce(total - good, 0)::BIGINT AS rejected_posts,
    coalesce(good, 0)::BIGINT AS publishable_posts,
    coalesce(again, 0)::BIGINT AS repeated_posts
FROM post_files LEFT JOIN counts USING (file_name)
