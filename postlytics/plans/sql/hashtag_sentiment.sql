, s AS (SELECT t.line_id, sum(l.score) AS score FROM toks t JOIN sentiment_lexicon l ON l.word = t.tok GROUP BY t.line_id),
ps AS (SELECT p.line_id, CASE WHEN coalesce(s.score, 0) > 0 THEN 'positive' WHEN coalesce(s.score, 0) < 0 THEN 'negative' ELSE 'neutral' END AS sentiment
       FROM posts p LEFT JOIN s USING (line_id)),
lt AS (SELECT DISTINCT line_id, hashtag FROM tags)
SELECT hashtag, count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral
FROM lt JOIN ps USING (line_id) GROUP BY hashtag
