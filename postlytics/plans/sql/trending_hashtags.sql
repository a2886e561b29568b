, c AS (SELECT make_timestamp((epoch_us(created_at) // 3600000000) * 3600000000) AS window_start, make_timestamp((epoch_us(created_at) // 3600000000) * 3600000000 + 3600000000) AS window_end, hashtag, count(*) AS count FROM tags GROUP BY ALL)
SELECT c.window_start, c.window_end, c.hashtag, c.count, coalesce(p.count, 0) AS previous, c.count - coalesce(p.count, 0) AS change
FROM c LEFT JOIN c p ON p.hashtag = c.hashtag AND p.window_start = c.window_start - INTERVAL 1 HOUR
