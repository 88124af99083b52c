SELECT from_language, to_language, count(*) AS moves, count(DISTINCT id) AS repos,
    count(DISTINCT id) FILTER (to_language = final_language) AS stayed
FROM (
    SELECT id, language AS to_language,
        lag(language) OVER (PARTITION BY id ORDER BY polled_at, seq) AS from_language,
        first(language) OVER (PARTITION BY id ORDER BY polled_at DESC, seq DESC) AS final_language
    FROM sightings WHERE usable
)
WHERE from_language <> to_language
GROUP BY ALL
