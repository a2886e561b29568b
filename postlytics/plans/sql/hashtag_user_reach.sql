, lt AS (SELECT DISTINCT line_id, id, user_id, hashtag FROM tags)
SELECT hashtag, count(*) AS lines, count(DISTINCT id) AS posts, count(DISTINCT user_id) AS users FROM lt GROUP BY hashtag
