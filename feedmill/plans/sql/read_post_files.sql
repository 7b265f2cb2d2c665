SELECT * EXCLUDE (written_at, engagement, publishable) FROM $file_posts
