SELECT user_id, count(DISTINCT id) AS posts, count(DISTINCT CASE WHEN is_retweet THEN id END) AS reposts,
       min(created_at) AS first_post_at, max(created_at) AS last_post_at,
       count(DISTINCT epoch_us(created_at) // 60000000) AS active_minutes
FROM posts GROUP BY user_id
