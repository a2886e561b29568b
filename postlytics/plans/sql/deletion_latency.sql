, dl_notice AS (
    SELECT delete_id AS id,
           min(CASE WHEN regexp_full_match(delete_ts_ms, '[0-9]+') THEN make_timestamp(delete_ts_ms::BIGINT * 1000) END) AS deleted_at
    FROM parsed WHERE delete_id IS NOT NULL GROUP BY delete_id),
dl_created AS (SELECT id, min(created_at) AS created_at FROM posts GROUP BY id)
SELECT id, created_at, deleted_at, floor((epoch_us(deleted_at) - epoch_us(created_at)) / 1000000)::BIGINT AS latency_seconds
FROM dl_notice JOIN dl_created USING (id) WHERE deleted_at IS NOT NULL
