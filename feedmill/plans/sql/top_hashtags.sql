SELECT row_number() OVER (ORDER BY usage_count DESC, hashtags NULLS LAST) AS position, *
FROM $hashtag_metrics_summary
QUALIFY position <= 10
