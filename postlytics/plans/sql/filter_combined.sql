, term_toks AS (
    SELECT DISTINCT term_id, tok
    FROM (SELECT term_id, unnest(regexp_split_to_array(lower(replace(term, chr(304), 'i' || chr(775))), '[^\p{L}\p{N}_]+')) AS tok FROM tracked_terms)
    WHERE length(tok) > 0
), need AS (SELECT term_id, count(*) AS n FROM term_toks GROUP BY term_id),
hits AS (SELECT p.line_id, t.term_id, count(DISTINCT t.tok) AS found FROM toks p JOIN term_toks t ON p.tok = t.tok GROUP BY ALL),
tracked AS (SELECT DISTINCT line_id FROM hits JOIN need USING (term_id) WHERE found = n)
SELECT line_id, id FROM parsed
WHERE reason IS NULL AND lower(trim(lang)) IN ('en') AND line_id IN (SELECT line_id FROM tracked) AND CASE
    WHEN point_lat IS NOT NULL THEN point_lon BETWEEN -168.48 AND -50.36 AND point_lat BETWEEN 13.23 AND 72.76
    WHEN ring_vertices > 0 THEN ring_min_lon <= -50.36 AND ring_max_lon >= -168.48
                             AND ring_min_lat <= 72.76 AND ring_max_lat >= 13.23
    ELSE FALSE END
