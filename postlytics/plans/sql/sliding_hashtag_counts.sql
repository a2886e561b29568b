, starts AS (SELECT hashtag, (epoch_us(created_at) // 300000000) * 300000000 AS s FROM tags)
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 600000000) AS window_end, hashtag, count(*) AS count
FROM (SELECT hashtag, s AS w FROM starts UNION ALL SELECT hashtag, s - 300000000 FROM starts) GROUP BY ALL
