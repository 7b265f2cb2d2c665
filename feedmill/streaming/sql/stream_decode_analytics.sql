SELECT partition_no, msg_offset, body IS NOT NULL AS well_formed,
    "timestamp", user_id, username, followers, engagement, language, location
FROM $analytics_messages
