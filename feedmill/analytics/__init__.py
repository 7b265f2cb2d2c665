"""Analyses of stored posts: hashtags, authors, engagement, activity over time and mentions."""
