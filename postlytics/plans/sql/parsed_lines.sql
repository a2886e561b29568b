-- Reference parse of feed_lines for DuckDB: one row per line with its
-- reject reason (NULL for a valid post) and the normalized post columns.
-- Other reference queries start with this WITH-block and select from
-- "parsed" or "posts".
WITH j AS (
    SELECT line_id, timezone('UTC', arrived_at) AS arrived_at, landing_file, line,
           CASE WHEN json_valid(line) THEN line::JSON END AS js
    FROM feed_lines
),
f AS (
    SELECT *,
        json_type(js) AS top_kind,
        json_type(js, '$.created_at') AS created_kind,
        json_extract_string(js, '$.created_at') AS created_raw,
        json_type(js, '$.id') AS id_kind,
        json_extract_string(js, '$.id') AS id_raw,
        json_type(js, '$.text') AS text_kind,
        json_extract_string(js, '$.text') AS text_raw,
        json_type(js, '$.user.id') AS user_kind,
        json_extract_string(js, '$.user.id') AS user_raw,
        json_type(js, '$.favorite_count') AS fav_kind,
        json_extract_string(js, '$.favorite_count') AS fav_raw,
        json_type(js, '$.retweeted_status.id') AS rid_kind,
        json_extract_string(js, '$.retweeted_status.id') AS rid_raw,
        json_type(js, '$.retweeted_status.user.id') AS ruid_kind,
        json_extract_string(js, '$.retweeted_status.user.id') AS ruid_raw,
        json_type(js, '$.retweeted_status.favorite_count') AS rfav_kind,
        json_extract_string(js, '$.retweeted_status.favorite_count') AS rfav_raw,
        json_extract(js, '$.retweeted_status') IS NOT NULL AS is_retweet,
        CASE WHEN json_type(js, '$.lang') = 'VARCHAR' THEN json_extract_string(js, '$.lang') END AS lang,
        json_type(js, '$.coordinates.coordinates') AS pt_kind,
        json_array_length(js, '$.coordinates.coordinates') AS pt_len,
        json_type(js, '$.coordinates.coordinates[0]') AS pt0_kind,
        json_type(js, '$.coordinates.coordinates[1]') AS pt1_kind,
        TRY_CAST(json_extract_string(js, '$.coordinates.coordinates[0]') AS DOUBLE) AS pt_lon,
        TRY_CAST(json_extract_string(js, '$.coordinates.coordinates[1]') AS DOUBLE) AS pt_lat,
        json_type(js, '$.place.bounding_box.coordinates[0]') AS ring_kind,
        TRY_CAST(json_extract(js, '$.place.bounding_box.coordinates[0]') AS DOUBLE[][]) AS ring,
        json_extract(js, '$.entities.hashtags') AS tags_js,
        json_type(js, '$.place') AS place_kind,
        json_extract_string(js, '$.place.id') AS place_id,
        json_extract_string(js, '$.place.full_name') AS place_full_name,
        json_extract_string(js, '$.place.country_code') AS place_country_code,
        json_extract(js, '$.delete') IS NOT NULL AS is_delete,
        json_extract(js, '$.limit') IS NOT NULL AS is_limit,
        json_type(js, '$.delete.status.id') AS del_kind,
        json_extract_string(js, '$.delete.status.id') AS del_raw,
        json_extract_string(js, '$.delete.timestamp_ms') AS del_ts
    FROM j
),
g AS (
    SELECT *,
        CASE WHEN created_kind = 'VARCHAR' AND substr(created_raw, 1, 4) IN ('Mon ', 'Tue ', 'Wed ', 'Thu ', 'Fri ', 'Sat ', 'Sun ')
             THEN timezone('UTC', try_strptime(substr(created_raw, 5), '%b %d %H:%M:%S %z %Y')) END AS created_at,
        CASE WHEN id_kind IN ('UBIGINT', 'BIGINT') OR (id_kind = 'VARCHAR' AND regexp_full_match(id_raw, '[0-9]+'))
             THEN TRY_CAST(id_raw AS BIGINT) END AS id,
        CASE WHEN text_kind = 'VARCHAR' THEN text_raw END AS text,
        CASE WHEN user_kind IN ('UBIGINT', 'BIGINT') OR (user_kind = 'VARCHAR' AND regexp_full_match(user_raw, '[0-9]+'))
             THEN TRY_CAST(user_raw AS BIGINT) END AS user_id,
        coalesce(CASE WHEN fav_kind IN ('UBIGINT', 'BIGINT') OR (fav_kind = 'VARCHAR' AND regexp_full_match(fav_raw, '[0-9]+'))
             THEN TRY_CAST(fav_raw AS INTEGER) END, 0) AS favorite_count,
        CASE WHEN rid_kind IN ('UBIGINT', 'BIGINT') OR (rid_kind = 'VARCHAR' AND regexp_full_match(rid_raw, '[0-9]+'))
             THEN TRY_CAST(rid_raw AS BIGINT) END AS retweeted_id,
        CASE WHEN ruid_kind IN ('UBIGINT', 'BIGINT') OR (ruid_kind = 'VARCHAR' AND regexp_full_match(ruid_raw, '[0-9]+'))
             THEN TRY_CAST(ruid_raw AS BIGINT) END AS retweeted_user_id,
        CASE WHEN rfav_kind IN ('UBIGINT', 'BIGINT') OR (rfav_kind = 'VARCHAR' AND regexp_full_match(rfav_raw, '[0-9]+'))
             THEN TRY_CAST(rfav_raw AS INTEGER) END AS retweeted_favorite_count,
        CASE WHEN del_kind IN ('UBIGINT', 'BIGINT') OR (del_kind = 'VARCHAR' AND regexp_full_match(del_raw, '[0-9]+'))
             THEN TRY_CAST(del_raw AS BIGINT) END AS delete_id,
        pt_kind = 'ARRAY' AND pt_len >= 2 AS has_pair,
        pt0_kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND pt1_kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') AS pair_numeric,
        list_filter(CAST(json_extract_string(tags_js, '$[*].text') AS VARCHAR[]), lambda x: x IS NOT NULL) AS tag_raw
    FROM f
),
parsed AS (
    SELECT line_id, arrived_at, landing_file, line,
        CASE
            WHEN regexp_full_match(line, '\s*') THEN 'blank_line'
            WHEN js IS NULL THEN 'not_json'
            WHEN top_kind <> 'OBJECT' THEN 'not_object'
            WHEN created_at IS NOT NULL AND id IS NOT NULL AND text IS NOT NULL AND user_id IS NOT NULL THEN NULL
            WHEN is_delete THEN 'delete_notice'
            WHEN is_limit THEN 'limit_notice'
            WHEN json_extract(js, '$.created_at') IS NULL AND json_extract(js, '$.id') IS NULL
                 AND json_extract(js, '$.text') IS NULL AND json_extract(js, '$.user') IS NULL THEN 'other_notice'
            WHEN created_kind IS NULL OR created_kind = 'NULL' THEN 'missing_created_at'
            WHEN created_at IS NULL THEN 'bad_created_at'
            WHEN id_kind IS NULL OR id_kind = 'NULL' THEN 'missing_id'
            WHEN id IS NULL THEN 'bad_id'
            WHEN text_kind IS NULL OR text_kind = 'NULL' THEN 'missing_text'
            WHEN text IS NULL THEN 'bad_text'
            WHEN user_kind IS NULL OR user_kind = 'NULL' THEN 'missing_user_id'
            ELSE 'bad_user_id'
        END AS reason,
        created_at, id, text, is_retweet, user_id,
        CASE WHEN len(list_filter(tag_raw, lambda x, i: list_position(tag_raw, x) = i)) > 0
             THEN list_filter(tag_raw, lambda x, i: list_position(tag_raw, x) = i) END AS hashtags,
        CASE
            WHEN has_pair AND pair_numeric THEN
                {'lat': CASE WHEN pt_lat::FLOAT = 0 THEN 0.0::FLOAT ELSE pt_lat::FLOAT END,
                 'lon': CASE WHEN pt_lon::FLOAT = 0 THEN 0.0::FLOAT ELSE pt_lon::FLOAT END}
            WHEN has_pair THEN NULL
            WHEN ring_kind = 'ARRAY' AND ring IS NOT NULL THEN
                {'lat': CASE WHEN len(ring) = 0 THEN 0.0::FLOAT ELSE
                        (list_reduce(list_transform(ring, lambda p: p[2]::FLOAT), lambda a, b: a + b) / 4)::FLOAT + 0.0::FLOAT END,
                 'lon': CASE WHEN len(ring) = 0 THEN 0.0::FLOAT ELSE
                        (list_reduce(list_transform(ring, lambda p: p[1]::FLOAT), lambda a, b: a + b) / 4)::FLOAT + 0.0::FLOAT END}
        END AS location,
        favorite_count, lang, retweeted_id, retweeted_user_id, retweeted_favorite_count,
        CASE WHEN has_pair AND pair_numeric THEN pt_lat END AS point_lat,
        CASE WHEN has_pair AND pair_numeric THEN pt_lon END AS point_lon,
        len(ring) AS ring_vertices,
        list_min(list_transform(ring, lambda p: p[1])) AS ring_min_lon,
        list_max(list_transform(ring, lambda p: p[1])) AS ring_max_lon,
        list_min(list_transform(ring, lambda p: p[2])) AS ring_min_lat,
        list_max(list_transform(ring, lambda p: p[2])) AS ring_max_lat,
        place_kind = 'OBJECT' AS has_place, place_id, place_full_name, place_country_code,
        is_delete, is_limit, delete_id, del_ts AS delete_ts_ms
    FROM g
),
posts AS (
    SELECT line_id, arrived_at, created_at, id, text, is_retweet, user_id, hashtags, location,
           favorite_count, lang, retweeted_id, retweeted_user_id, retweeted_favorite_count
    FROM parsed WHERE reason IS NULL
),
words AS (
    SELECT p.line_id, p.id, p.created_at, p.arrived_at, w AS word
    FROM (SELECT *, unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS piece FROM posts) p,
         LATERAL (SELECT lower(replace(replace(p.piece, chr(11), ''), chr(304), 'i' || chr(775))) AS w) x
    WHERE length(w) > 0 AND left(w, 1) NOT IN ('@', '#')
),
tags AS (
    SELECT line_id, id, user_id, created_at, arrived_at, lower(replace(t, chr(304), 'i' || chr(775))) AS hashtag
    FROM (SELECT *, unnest(hashtags) AS t FROM posts)
    WHERE length(t) > 0
),
toks AS (
    SELECT line_id, id, created_at, tok
    FROM (SELECT *, unnest(regexp_split_to_array(lower(replace(text, chr(304), 'i' || chr(775))), '[^\p{L}\p{N}_]+')) AS tok FROM posts)
    WHERE length(tok) > 0
)
