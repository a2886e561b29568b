, judged AS (
    SELECT label_id, post_id, annotator_id, lower(trim(label)) AS label FROM sentiment_labels
    WHERE lower(trim(label)) IN ('positive', 'negative', 'neutral')
), met AS (
    SELECT a.label_id, a.annotator_id, count(b.label_id) AS pairs, count(CASE WHEN a.label = b.label THEN 1 END) AS agreed
    FROM judged a LEFT JOIN judged b ON a.post_id = b.post_id AND a.annotator_id <> b.annotator_id
    GROUP BY a.label_id, a.annotator_id
)
SELECT annotator_id, count(*) AS judgements, sum(pairs)::BIGINT AS pairs, sum(agreed)::BIGINT AS agreed,
       CASE WHEN sum(pairs) > 0 THEN sum(agreed) / sum(pairs) END AS agreement
FROM met GROUP BY annotator_id
