SELECT *,
    CASE
        WHEN split_part(old_name, '/', 1) = split_part(new_name, '/', 1) THEN 'rename'
        WHEN split(old_name, '/')[2:] = split(new_name, '/')[2:] THEN 'transfer'
        ELSE 'both'
    END AS kind
FROM (
    SELECT seq, id, polled_at,
        lag(name) OVER (PARTITION BY id ORDER BY polled_at, seq) AS old_name, name AS new_name
    FROM sightings WHERE contains(name, '/')
)
WHERE old_name <> new_name
