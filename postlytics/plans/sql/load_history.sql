, gone AS (SELECT DISTINCT delete_id AS id FROM parsed WHERE delete_id IS NOT NULL),
likes AS (
    SELECT id, max(n) AS n FROM (
        SELECT id, favorite_count AS n FROM posts UNION ALL SELECT id, favorite_count FROM stored_posts
        UNION ALL SELECT retweeted_id, retweeted_favorite_count FROM posts
        UNION ALL SELECT retweeted_id, retweeted_favorite_count FROM stored_posts
    ) GROUP BY id
), delivered AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_id) AS nth FROM posts),
merged AS (
    SELECT id, created_at, text, is_retweet, user_id, hashtags, location, lang, retweeted_id, retweeted_user_id, retweeted_favorite_count
    FROM delivered WHERE nth = 1
    UNION ALL
    SELECT id, min(timezone('UTC', created_at)), min(text COLLATE "binary"), min(is_retweet), min(user_id), min(hashtags), min(location), min(lang COLLATE "binary"),
           min(retweeted_id), min(retweeted_user_id), min(retweeted_favorite_count)
    FROM stored_posts WHERE id NOT IN (SELECT id FROM posts) GROUP BY id
)
SELECT id, created_at, text, is_retweet, user_id, hashtags, location, n AS favorite_count, lang, retweeted_id, retweeted_user_id,
       retweeted_favorite_count
FROM merged JOIN likes USING (id) WHERE id NOT IN (SELECT id FROM gone)
