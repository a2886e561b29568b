SELECT make_timestamp((epoch_us(created_at) // 60000000) * 60000000) AS window_start,
       make_timestamp((epoch_us(created_at) // 60000000) * 60000000 + 60000000) AS window_end,
       hashtag, count(*) AS count
FROM tags GROUP BY ALL
