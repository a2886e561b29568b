SELECT line_id, id FROM parsed
WHERE reason IS NULL AND CASE
    WHEN point_lat IS NOT NULL THEN point_lon BETWEEN -168.48 AND -50.36 AND point_lat BETWEEN 13.23 AND 72.76
    WHEN ring_vertices > 0 THEN ring_min_lon <= -50.36 AND ring_max_lon >= -168.48
                             AND ring_min_lat <= 72.76 AND ring_max_lat >= 13.23
    ELSE FALSE END
