SELECT post_date, lang,
    row_number() OVER (PARTITION BY post_date, lang ORDER BY engagement DESC, id_str) AS position,
    id_str, user_name, text, engagement
FROM (SELECT *, retweet_count::BIGINT + favorite_count AS engagement FROM $timed_raw)
WHERE post_date IS NOT NULL AND engagement IS NOT NULL
QUALIFY position <= 5
