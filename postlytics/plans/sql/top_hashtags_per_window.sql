, c AS (SELECT make_timestamp((epoch_us(created_at) // 3600000000) * 3600000000) AS window_start, make_timestamp((epoch_us(created_at) // 3600000000) * 3600000000 + 3600000000) AS window_end, hashtag, count(*) AS count FROM tags GROUP BY ALL),
r AS (SELECT *, (row_number() OVER (PARTITION BY window_start ORDER BY count DESC, hashtag COLLATE "binary"))::INTEGER AS rank FROM c)
SELECT window_start, window_end, rank, hashtag, count FROM r WHERE rank <= 10
