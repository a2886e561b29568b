, term_toks AS (
    SELECT DISTINCT term_id, tok
    FROM (SELECT term_id, unnest(regexp_split_to_array(lower(replace(term, chr(304), 'i' || chr(775))), '[^\p{L}\p{N}_]+')) AS tok FROM tracked_terms)
    WHERE length(tok) > 0
), need AS (SELECT term_id, count(*) AS n FROM term_toks GROUP BY term_id),
hits AS (
    SELECT p.line_id, p.id, t.term_id, count(DISTINCT t.tok) AS found
    FROM toks p JOIN term_toks t ON p.tok = t.tok GROUP BY ALL
)
SELECT line_id, id, count(*) AS matched FROM hits JOIN need USING (term_id)
WHERE found = n GROUP BY line_id, id
