SELECT floor(location.lat::DOUBLE / 1.0)::INTEGER AS cell_lat, floor(location.lon::DOUBLE / 1.0)::INTEGER AS cell_lon, count(*) AS count
FROM posts WHERE location IS NOT NULL
  AND location.lon >= (-168.48)::FLOAT AND location.lon <= (-50.36)::FLOAT
  AND location.lat >= (13.23)::FLOAT AND location.lat <= (72.76)::FLOAT
GROUP BY ALL
