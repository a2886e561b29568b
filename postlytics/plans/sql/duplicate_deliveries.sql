SELECT id, count(*) AS deliveries, min(line_id) AS first_line_id, max(line_id) AS last_line_id,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM posts GROUP BY id HAVING count(*) >= 2
