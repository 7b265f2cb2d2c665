-- The UTC instant that the column time_text names, or null if it is unreadable.
CASE WHEN regexp_full_match(
    time_text,
    '(?i)(mon|tue|wed|thu|fri|sat|sun) [a-z]{3} \d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]((0\d|1[0-7])[0-5]\d|1800) \d{4}'
) AND time_text NOT LIKE '% 0000'
THEN make_timestamp(epoch_us(try_strptime(substr(time_text, 5), '%b %d %H:%M:%S %z %Y'))) END
