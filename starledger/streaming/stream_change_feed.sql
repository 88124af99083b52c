SELECT seq, id, if(old IS NULL, 'insert', 'update') AS action,
    CASE WHEN old IS NOT NULL THEN array_to_string([
        field FOR field IN json_keys(to_json(record))
        IF (to_json(old) ->> field) IS DISTINCT FROM (to_json(record) ->> field)
    ], ',') END AS changed_fields,
    old.stars AS old_stars, stars AS new_stars,
    old.language AS old_language, language AS new_language
FROM (
    SELECT *, lag(record) OVER (PARTITION BY id ORDER BY seq NULLS FIRST) AS old
    FROM (FROM stored UNION ALL FROM accepted)
)
WHERE seq IS NOT NULL AND old IS DISTINCT FROM record
