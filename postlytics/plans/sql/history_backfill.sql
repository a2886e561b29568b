, cand AS (
    SELECT id, 0 AS src, line_id AS k1, created_at, text, user_id, is_retweet FROM posts
    WHERE created_at >= TIMESTAMP '2026-05-04 05:45:00' AND created_at < TIMESTAMP '2026-05-04 06:15:00'
    UNION ALL
    SELECT id, 1, NULL, timezone('UTC', created_at), text, user_id, is_retweet FROM stored_posts
    WHERE timezone('UTC', created_at) >= TIMESTAMP '2026-05-04 05:45:00' AND timezone('UTC', created_at) < TIMESTAMP '2026-05-04 06:15:00'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY src, k1, created_at, text COLLATE "binary") AS rn,
           bool_or(src = 0) OVER (PARTITION BY id) AS in_feed, bool_or(src = 1) OVER (PARTITION BY id) AS in_history
    FROM cand
)
SELECT id, created_at, user_id, is_retweet, in_feed, in_history FROM ranked WHERE rn = 1
