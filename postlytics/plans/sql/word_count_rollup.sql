SELECT 'hour' AS level, make_timestamp((epoch_us(created_at) // 3600000000) * 3600000000) AS period_start, word, count(*) AS count FROM words GROUP BY ALL
UNION ALL SELECT 'day', date_trunc('day', created_at), word, count(*) FROM words GROUP BY ALL
UNION ALL SELECT 'all', NULL::TIMESTAMP, word, count(*) FROM words GROUP BY ALL
