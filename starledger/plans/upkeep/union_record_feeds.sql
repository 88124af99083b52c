SELECT id, name, stars, forks, language, created_at, updated_at, url,
    count(*) FILTER (feed = 'polls') AS from_sightings,
    count(*) FILTER (feed = 'log') AS from_messages
FROM records
WHERE feed <> 'stored'
GROUP BY ALL
