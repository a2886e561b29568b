, gone AS (SELECT DISTINCT delete_id AS id FROM parsed WHERE delete_id IS NOT NULL),
counted AS (
    SELECT 'word' AS result, id, created_at, word AS key FROM words
    UNION ALL SELECT 'hashtag', id, created_at, hashtag FROM tags
    UNION ALL SELECT 'type', id, created_at, CASE WHEN is_retweet THEN 'Retweet' ELSE 'Tweet' END FROM posts
    UNION ALL SELECT 'geo', id, created_at, location.lat::VARCHAR || ',' || location.lon::VARCHAR FROM posts WHERE location IS NOT NULL
)
SELECT result, make_timestamp((epoch_us(created_at) // 60000000) * 60000000) AS window_start,
       make_timestamp((epoch_us(created_at) // 60000000) * 60000000 + 60000000) AS window_end, key,
       count(*) AS published, count(CASE WHEN id NOT IN (SELECT id FROM gone) THEN 1 END) AS remaining
FROM counted GROUP BY ALL HAVING published <> remaining
