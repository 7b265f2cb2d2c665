SELECT row_number() OVER (ORDER BY total_followers DESC NULLS LAST, location NULLS LAST) AS position, *
FROM $location_stats
QUALIFY position <= 5
