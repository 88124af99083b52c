WITH RECURSIVE names AS (
    SELECT id, nullif(name, '') AS name FROM repo_sightings
    UNION
    SELECT id, nullif(name, '') FROM stored_repos
),
reach (id, other) AS (
    SELECT id, id FROM names
    UNION
    SELECT reach.id, b.id
    FROM reach JOIN names AS a ON a.id = reach.other JOIN names AS b ON b.name = a.name
)
SELECT reach.id, min(other) AS group_id, count(DISTINCT other) AS group_size,
    count(DISTINCT name) AS group_names
FROM reach JOIN names ON names.id = reach.other
GROUP BY reach.id
