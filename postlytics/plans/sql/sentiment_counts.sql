, s AS (SELECT t.line_id, sum(l.score) AS score FROM toks t JOIN sentiment_lexicon l ON l.word = t.tok GROUP BY t.line_id),
ps AS (SELECT p.created_at, CASE WHEN coalesce(s.score, 0) > 0 THEN 'positive' WHEN coalesce(s.score, 0) < 0 THEN 'negative' ELSE 'neutral' END AS sentiment
       FROM posts p LEFT JOIN s USING (line_id))
SELECT make_timestamp((epoch_us(created_at) // 60000000) * 60000000) AS window_start, make_timestamp((epoch_us(created_at) // 60000000) * 60000000 + 60000000) AS window_end, sentiment, count(*) AS count FROM ps GROUP BY ALL
