SELECT id, arg_min(line_id, line_id) AS line_id, arg_min(arrived_at, line_id) AS arrived_at,
       arg_min(created_at, line_id) AS created_at, arg_min(user_id, line_id) AS user_id,
       arg_min(is_retweet, line_id) AS is_retweet, count(*) AS deliveries
FROM posts GROUP BY id
