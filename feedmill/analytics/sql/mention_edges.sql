WITH named AS (
    SELECT id_str, posted_at, lower(user_name) AS source,
        lower(unnest(regexp_extract_all(text, '\B@(\w+)', 1))) AS target
    FROM $timed_raw
    WHERE user_name <> ''
),
edges AS (
    SELECT source, target, count(DISTINCT id_str) AS post_count, min(posted_at) AS first_at, max(posted_at) AS last_at
    FROM named
    WHERE source <> target
    GROUP BY source, target
)
SELECT *, EXISTS (FROM edges AS back WHERE back.source = e.target AND back.target = e.source) AS mutual
FROM edges AS e
