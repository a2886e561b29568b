SELECT line_id, arrived_at, line, reason FROM parsed WHERE reason IS NOT NULL
