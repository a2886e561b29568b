, e AS (SELECT user_id AS reposter, retweeted_user_id AS author, count(DISTINCT id) AS weight
        FROM posts WHERE retweeted_user_id IS NOT NULL GROUP BY ALL),
s AS (SELECT reposter AS user_id, 1 AS o, weight FROM e UNION ALL SELECT author, 0, weight FROM e)
SELECT user_id, count(*) FILTER (WHERE o = 1) AS out_degree, count(*) FILTER (WHERE o = 0) AS in_degree,
       coalesce(sum(weight) FILTER (WHERE o = 1), 0)::BIGINT AS out_weight, coalesce(sum(weight) FILTER (WHERE o = 0), 0)::BIGINT AS in_weight
FROM s GROUP BY user_id
