SELECT search_id, id,
    (row_number() OVER (PARTITION BY search_id ORDER BY stars DESC, id))::INT AS place, name, stars
FROM saved_searches AS s
JOIN catalogue AS c
    ON stars > min_stars
    AND DATE '2024-01-28' - created_date < window_days
    AND (s.language IS NULL OR s.language = c.language)
QUALIFY place <= top_k
