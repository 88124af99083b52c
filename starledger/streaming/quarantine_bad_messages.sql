SELECT seq, sent_at,
    CASE
        WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN language IS NULL THEN 'no_language'
        WHEN NOT usable THEN 'placeholder_language'
        ELSE 'no_id'
    END AS reason,
    id, octet_length(value) AS payload_bytes
FROM decoded
WHERE NOT usable OR id IS NULL
