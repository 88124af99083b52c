WITH cells AS (
    SELECT id, usable, created_micros,
        unnest(['name', 'stars', 'forks', 'language', 'created_at', 'updated_at', 'url']) AS field,
        unnest([name, stars::TEXT, forks::TEXT, language, created_at, updated_at, url]) AS found,
        unnest([NULL, NULL, NULL, NULL, created_micros, updated_micros, NULL]) AS micros
    FROM stored
)
SELECT id, field, problem, found
FROM cells, LATERAL (VALUES
    ('missing', field <> 'language' AND found IS NULL),
    ('negative', field IN ('stars', 'forks') AND found LIKE '-%'),
    ('unusable', field = 'language' AND NOT usable),
    ('unreadable', field IN ('created_at', 'updated_at') AND found IS NOT NULL AND micros IS NULL),
    ('future', micros >= epoch_us(TIMESTAMP '2024-01-01')),
    ('before_creation', field = 'updated_at' AND micros < created_micros)
) AS rules (problem, broken)
WHERE broken
