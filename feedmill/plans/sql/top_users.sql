SELECT row_number() OVER (ORDER BY total_engagement DESC NULLS LAST, username NULLS LAST) AS position, *
FROM $user_metrics_summary
QUALIFY position <= 5
