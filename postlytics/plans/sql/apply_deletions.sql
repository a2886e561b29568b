SELECT delete_id AS id,
       min(CASE WHEN regexp_full_match(delete_ts_ms, '[0-9]+') THEN make_timestamp(delete_ts_ms::BIGINT * 1000) END) AS deleted_at,
       count(*) AS notices,
       delete_id IN (SELECT id FROM posts) AS in_feed,
       delete_id IN (SELECT id FROM stored_posts) AS in_history
FROM parsed WHERE delete_id IS NOT NULL GROUP BY delete_id
