WITH counts AS (SELECT id_str, max(retweet_count) AS retweets, max(favorite_count) AS likes FROM posts GROUP BY id_str)
SELECT hashtag, count(*) AS post_count, count(*) FILTER (is_first) AS first_tag_posts,
    avg(retweets) AS avg_retweets, avg(likes) AS avg_likes
FROM $post_tags JOIN counts USING (id_str)
GROUP BY hashtag
