SELECT * EXCLUDE (time_text), strftime(posted_at, '%Y-%m-%d %H:%M:%S') AS posted_text FROM $timed_raw
