WITH marked AS (
    SELECT *, polled_at - lag(polled_at) OVER (PARTITION BY id ORDER BY polled_at) AS pause
    FROM sightings
)
SELECT id, min(polled_at) AS first_at, max(polled_at) AS last_at, count(*) AS sightings,
    min(stars) AS min_stars, max(stars) AS max_stars
FROM (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 60 SECONDS)
            OVER (PARTITION BY id ORDER BY polled_at) AS visit
    FROM marked
)
GROUP BY id, visit
