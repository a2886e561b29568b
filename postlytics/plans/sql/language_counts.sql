SELECT make_timestamp((epoch_us(created_at) // 60000000) * 60000000) AS window_start, make_timestamp((epoch_us(created_at) // 60000000) * 60000000 + 60000000) AS window_end, lower(trim(lang)) AS lang, count(*) AS count
FROM posts GROUP BY ALL
