, wm AS (
    SELECT line_id, id, created_at, arrived_at,
           max(created_at) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
    FROM posts
)
SELECT line_id, id, created_at, make_timestamp((epoch_us(created_at) // 60000000) * 60000000) AS window_start, watermark,
       floor((epoch_us(arrived_at) - epoch_us(created_at)) / 1000000)::BIGINT AS lag_seconds
FROM wm WHERE watermark IS NOT NULL AND make_timestamp((epoch_us(created_at) // 60000000) * 60000000 + 60000000) <= watermark
