, r AS (SELECT retweeted_id, min(retweeted_user_id) AS author, count(DISTINCT id) AS reposts FROM posts
        WHERE retweeted_id IS NOT NULL GROUP BY retweeted_id)
SELECT (row_number() OVER (ORDER BY reposts DESC, retweeted_id))::INTEGER AS rank, retweeted_id, author, reposts
FROM r ORDER BY reposts DESC, retweeted_id LIMIT 10
