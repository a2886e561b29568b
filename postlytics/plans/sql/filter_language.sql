SELECT line_id, id, lang FROM posts WHERE lower(trim(lang)) IN ('en')
