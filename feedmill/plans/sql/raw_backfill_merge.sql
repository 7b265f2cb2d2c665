WITH best AS (
    SELECT * FROM $flatten_raw_records
    WHERE (length(id_str) > 20 OR strlen(text) > 65535 OR length(created_at) > 50 OR length(hashtags) > 255
        OR length(user_id) > 20 OR length(user_name) > 50 OR length(lang) > 10) IS NOT TRUE
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id_str
        ORDER BY retweet_count + favorite_count DESC, text NULLS FIRST, created_at NULLS FIRST,
            hashtags NULLS FIRST, user_id NULLS FIRST, user_name NULLS FIRST, retweet_count, lang NULLS FIRST
    )
)
SELECT *, false AS inserted FROM raw_tweets
UNION ALL
SELECT *, true FROM best ANTI JOIN raw_tweets USING (id_str)
