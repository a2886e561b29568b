SELECT place_id, arg_min(place_full_name, line_id) AS full_name, arg_min(place_country_code, line_id) AS country_code,
       count(*) AS lines, count(DISTINCT id) AS posts, count(location) AS located
FROM parsed WHERE reason IS NULL AND has_place AND place_id IS NOT NULL GROUP BY place_id
