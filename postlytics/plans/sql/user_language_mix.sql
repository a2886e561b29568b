, lm_norm AS (SELECT user_id, id, lower(trim(lang)) AS lang FROM posts),
lm_per AS (SELECT user_id, lang, count(*) AS n FROM lm_norm WHERE lang IS NOT NULL GROUP BY ALL),
lm_mix AS (SELECT user_id, count(*) AS languages, arg_min(lang, (-n, lang COLLATE "binary")) AS top_lang,
                  max(n) / sum(n) AS top_share FROM lm_per GROUP BY user_id),
lm_tot AS (SELECT user_id, count(DISTINCT id) AS posts, count(*) AS lines FROM lm_norm GROUP BY user_id)
SELECT t.user_id, t.posts, t.lines, coalesce(m.languages, 0) AS languages, m.top_lang, m.top_share
FROM lm_tot t LEFT JOIN lm_mix m USING (user_id)
