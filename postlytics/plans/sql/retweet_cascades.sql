SELECT retweeted_id, count(DISTINCT id) AS reposts, count(DISTINCT user_id) AS reposters,
       min(created_at) AS first_repost_at, max(created_at) AS last_repost_at, max(retweeted_favorite_count)::BIGINT AS max_likes
FROM posts WHERE retweeted_id IS NOT NULL GROUP BY retweeted_id
