, s AS (SELECT t.line_id, sum(l.score) AS score FROM toks t JOIN sentiment_lexicon l ON l.word = t.tok GROUP BY t.line_id)
SELECT p.line_id, p.id, coalesce(s.score, 0)::BIGINT AS score,
       CASE WHEN coalesce(s.score, 0) > 0 THEN 'positive' WHEN coalesce(s.score, 0) < 0 THEN 'negative' ELSE 'neutral' END AS sentiment
FROM posts p LEFT JOIN s USING (line_id)
