SELECT unnest(coalesce(winner.record, stored.record)),
    CASE
        WHEN stored.id IS NULL THEN 'inserted'
        WHEN winner.id IS NULL THEN 'kept'
        WHEN winner.record IS NOT DISTINCT FROM stored.record THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM stored
FULL JOIN (FROM sightings WHERE usable QUALIFY seq = max(seq) OVER (PARTITION BY id)) AS winner
    ON winner.id = stored.id
