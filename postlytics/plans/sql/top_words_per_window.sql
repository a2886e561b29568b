, c AS (SELECT make_timestamp((epoch_us(created_at) // 60000000) * 60000000) AS window_start, make_timestamp((epoch_us(created_at) // 60000000) * 60000000 + 60000000) AS window_end, word, count(*) AS count FROM words GROUP BY ALL),
r AS (SELECT *, (row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word COLLATE "binary"))::INTEGER AS rank FROM c)
SELECT window_start, window_end, rank, word, count FROM r WHERE rank <= 10
