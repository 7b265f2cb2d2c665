SELECT location, sum(followers)::BIGINT AS total_followers FROM $analytics_messages GROUP BY location
