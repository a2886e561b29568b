, l AS (
    SELECT id, max(likes) AS likes FROM (
        SELECT id, favorite_count::BIGINT AS likes FROM posts
        UNION ALL SELECT retweeted_id, retweeted_favorite_count::BIGINT FROM posts
        WHERE retweeted_id IS NOT NULL AND retweeted_favorite_count IS NOT NULL) GROUP BY id
)
SELECT (row_number() OVER (ORDER BY likes DESC, id))::INTEGER AS rank, id, likes FROM l ORDER BY likes DESC, id LIMIT 10
