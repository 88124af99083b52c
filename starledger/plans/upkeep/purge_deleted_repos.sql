SELECT store, id, count(*) AS rows_before,
    count(*) FILTER (id IS NULL OR id IN (SELECT id FROM repo_catalog)) AS rows_after
FROM (
    SELECT 'table' AS store, id FROM stored_repos
    UNION ALL SELECT 'history', id FROM repo_sightings
    UNION ALL SELECT 'log', id FROM decoded
)
GROUP BY store, id
