WITH marked AS (
    SELECT *, struct_pack(name, stars, forks, language) AS content,
        lag(content) OVER (PARTITION BY id ORDER BY seq) IS DISTINCT FROM content AS opens
    FROM sightings WHERE usable
)
SELECT id, version, name, stars, forks, language, min(seq) AS from_seq,
    lead(min(seq)) OVER (PARTITION BY id ORDER BY version) AS to_seq,
    arg_min(polled_at, seq) AS opened_at, count(*) AS sightings
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY seq) AS version FROM marked)
GROUP BY id, version, name, stars, forks, language
