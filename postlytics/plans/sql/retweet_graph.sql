SELECT user_id AS reposter, retweeted_user_id AS author, count(DISTINCT id) AS weight
FROM posts WHERE retweeted_user_id IS NOT NULL GROUP BY ALL
