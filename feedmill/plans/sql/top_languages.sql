SELECT row_number() OVER (ORDER BY tweet_count DESC, language NULLS LAST) AS position, *
FROM $language_metrics_summary
QUALIFY position <= 20
