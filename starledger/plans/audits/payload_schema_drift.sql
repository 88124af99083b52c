WITH declaration AS (
    SELECT ['id', 'name', 'stars', 'forks', 'language', 'created_at', 'updated_at', 'url'] AS fields
),
found AS (
    SELECT sent_at, entry.key AS field,
        CASE
            WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN regexp_full_match(entry.value::VARCHAR, '-?\d+') THEN 'integer'
            WHEN entry.type = 'DOUBLE' THEN 'decimal'
            ELSE lower(entry.type)
        END AS json_type
    FROM messages, json_each(doc) AS entry
    UNION ALL
    SELECT sent_at, field, 'missing'
    FROM messages, (SELECT unnest(fields) AS field FROM declaration)
    WHERE NOT list_contains(json_keys(doc), field)
)
SELECT field, json_type, list_contains(fields, field) AS declared, count(*) AS messages,
    min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM found, declaration
GROUP BY ALL
