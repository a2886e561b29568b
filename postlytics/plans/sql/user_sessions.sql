, ses_each AS (SELECT user_id, id, min(created_at) AS t FROM posts GROUP BY user_id, id),
ses_flag AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY user_id ORDER BY t) IS NULL
                      OR t - lag(t) OVER (PARTITION BY user_id ORDER BY t) >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS nw FROM ses_each),
ses_id AS (SELECT *, sum(nw) OVER (PARTITION BY user_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM ses_flag)
SELECT user_id, min(t) AS session_start, max(t) + INTERVAL 30 MINUTE AS session_end, count(*) AS posts FROM ses_id GROUP BY user_id, sid
