WITH compared AS (
    SELECT s.record AS old, c.record AS new, c.usable
    FROM stored AS s
    FULL JOIN (
        SELECT id, usable,
            struct_pack(id, name, stars, forks, language, created_at, updated_at, url) AS record
        FROM catalogue
    ) AS c ON c.id = s.id
)
SELECT unnest(coalesce(new, old)),
    CASE WHEN new IS NULL THEN 'delete' WHEN old IS NULL THEN 'insert' ELSE 'update' END AS action,
    CASE WHEN action = 'update' THEN array_to_string([
        field FOR field IN json_keys(to_json(new))
        IF (to_json(old) ->> field) IS DISTINCT FROM (to_json(new) ->> field)
    ], ',') END AS changed_fields
FROM compared
WHERE new IS NULL OR (usable AND old IS DISTINCT FROM new)
