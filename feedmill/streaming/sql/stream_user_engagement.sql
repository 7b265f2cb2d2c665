SELECT username, sum(engagement)::BIGINT AS total_engagement FROM $analytics_messages GROUP BY username
