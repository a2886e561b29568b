SELECT make_timestamp((epoch_us(arrived_at) // 60000000) * 60000000) AS window_start,
       make_timestamp((epoch_us(arrived_at) // 60000000) * 60000000 + 60000000) AS window_end,
       count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS posts,
       count(*) FILTER (WHERE reason IS NOT NULL AND is_delete) AS deletes,
       count(*) FILTER (WHERE reason IS NOT NULL AND NOT is_delete AND is_limit) AS limits,
       count(*) FILTER (WHERE reason IS NOT NULL AND NOT coalesce(is_delete, FALSE) AND NOT coalesce(is_limit, FALSE)) AS rejected,
       max(CASE WHEN reason IS NULL THEN floor((epoch_us(arrived_at) - epoch_us(created_at)) / 1000000)::BIGINT END) AS max_lag_seconds
FROM parsed GROUP BY ALL
