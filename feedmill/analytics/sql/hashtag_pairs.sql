WITH tags AS (SELECT *, count(*) OVER (PARTITION BY hashtag) AS tag_posts FROM $post_tags)
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS pair_posts, a.tag_posts AS posts_a, b.tag_posts AS posts_b,
    count(*) / (a.tag_posts + b.tag_posts - count(*)) AS jaccard,
    count(*) * (SELECT count(DISTINCT id_str) FROM tags) / (a.tag_posts * b.tag_posts) AS lift
FROM tags AS a JOIN tags AS b ON a.id_str = b.id_str AND a.hashtag < b.hashtag
GROUP BY a.hashtag, b.hashtag, a.tag_posts, b.tag_posts
HAVING count(*) >= 2
