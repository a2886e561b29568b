, ws_words AS (SELECT line_id, count(*) AS n FROM words GROUP BY line_id),
ws_tags AS (SELECT line_id, count(*) AS n FROM tags GROUP BY line_id)
SELECT make_timestamp((epoch_us(created_at) // 60000000) * 60000000) AS window_start, make_timestamp((epoch_us(created_at) // 60000000) * 60000000 + 60000000) AS window_end, count(*) AS lines, count(DISTINCT id) AS posts,
       count(*) FILTER (WHERE is_retweet) AS reposts, count(location) AS located,
       count(DISTINCT user_id) AS users, coalesce(sum(ws_words.n), 0)::BIGINT AS words,
       coalesce(sum(ws_tags.n), 0)::BIGINT AS hashtags
FROM posts LEFT JOIN ws_words USING (line_id) LEFT JOIN ws_tags USING (line_id) GROUP BY ALL
