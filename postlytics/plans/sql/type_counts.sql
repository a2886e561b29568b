SELECT make_timestamp((epoch_us(created_at) // 60000000) * 60000000) AS window_start,
       make_timestamp((epoch_us(created_at) // 60000000) * 60000000 + 60000000) AS window_end,
       CASE WHEN is_retweet THEN 'Retweet' ELSE 'Tweet' END AS tweet_type,
       (epoch_us(created_at) // 60000000) * 60000 AS start_millis,
       count(*) AS count
FROM posts GROUP BY ALL
