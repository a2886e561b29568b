SELECT make_timestamp((epoch_us(created_at) // 60000000) * 60000000) AS window_start,
       make_timestamp((epoch_us(created_at) // 60000000) * 60000000 + 60000000) AS window_end,
       location.lat AS lat, location.lon AS lon, count(*) AS count
FROM posts WHERE location IS NOT NULL GROUP BY ALL
