, rv_each AS (SELECT retweeted_id, id, min(created_at) AS t FROM posts WHERE retweeted_id IS NOT NULL GROUP BY ALL),
rv_first AS (SELECT retweeted_id, min(t) AS first_repost_at FROM rv_each GROUP BY retweeted_id)
SELECT retweeted_id, first_repost_at,
       count(*) FILTER (WHERE t < first_repost_at + INTERVAL 10 MINUTE) AS reposts_10m,
       count(*) FILTER (WHERE t < first_repost_at + INTERVAL 60 MINUTE) AS reposts_60m,
       count(*) FILTER (WHERE t < first_repost_at + INTERVAL 360 MINUTE) AS reposts_360m,
       count(*) AS reposts_total
FROM rv_each JOIN rv_first USING (retweeted_id) GROUP BY retweeted_id, first_repost_at
