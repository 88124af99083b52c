SELECT seq, d.id, d.name, d.stars, d.forks, if(d.usable, d.language, c.language) AS language,
    d.created_at, d.updated_at, d.url, NOT d.usable AS from_catalog
FROM decoded AS d
LEFT JOIN catalogue AS c ON c.id = d.id
WHERE d.id IS NOT NULL AND (d.usable OR c.usable)
