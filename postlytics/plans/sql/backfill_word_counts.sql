, cand AS (
    SELECT id, 0 AS src, line_id AS k1, created_at, text FROM posts
    WHERE created_at >= TIMESTAMP '2026-05-04 05:45:00' AND created_at < TIMESTAMP '2026-05-04 06:15:00'
    UNION ALL
    SELECT id, 1, NULL, timezone('UTC', created_at), text FROM stored_posts
    WHERE timezone('UTC', created_at) >= TIMESTAMP '2026-05-04 05:45:00' AND timezone('UTC', created_at) < TIMESTAMP '2026-05-04 06:15:00'
), chosen AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY src, k1, created_at, text COLLATE "binary") AS rn FROM cand) WHERE rn = 1
), bw AS (
    SELECT c.created_at, w FROM (SELECT *, unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS piece FROM chosen) c,
         LATERAL (SELECT lower(replace(replace(c.piece, chr(11), ''), chr(304), 'i' || chr(775))) AS w) x
    WHERE length(w) > 0 AND left(w, 1) NOT IN ('@', '#')
)
SELECT make_timestamp((epoch_us(created_at) // 60000000) * 60000000) AS window_start, make_timestamp((epoch_us(created_at) // 60000000) * 60000000 + 60000000) AS window_end, w AS word, count(*) AS count FROM bw GROUP BY ALL
