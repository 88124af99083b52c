SELECT c.language, count(*) AS repos, count(s.id) AS matched_repos,
    matched_repos / repos AS coverage,
    count(s.id) FILTER (s.language IS DISTINCT FROM c.language) AS other_language,
    count(s.id) FILTER (s.name IS DISTINCT FROM c.name) AS other_name,
    coalesce(sum(c.stars - s.stars), 0)::BIGINT AS stars_behind
FROM catalogue AS c
LEFT JOIN stored_repos AS s ON s.id = c.id
WHERE c.stars > 500
GROUP BY c.language
