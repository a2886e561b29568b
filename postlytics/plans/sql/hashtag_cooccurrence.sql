, lt AS (SELECT DISTINCT line_id, id, hashtag FROM tags)
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(DISTINCT a.id) AS posts
FROM lt a JOIN lt b ON a.line_id = b.line_id AND a.hashtag COLLATE "binary" < b.hashtag COLLATE "binary"
GROUP BY ALL
