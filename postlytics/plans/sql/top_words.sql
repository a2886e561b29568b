, c AS (SELECT word, count(*) AS count FROM words GROUP BY word)
SELECT (row_number() OVER (ORDER BY count DESC, word COLLATE "binary"))::INTEGER AS rank, word, count
FROM c ORDER BY count DESC, word COLLATE "binary" LIMIT 10
