SELECT owner, count(*) AS repo_count, coalesce(sum(stars), 0)::BIGINT AS total_stars,
    count(DISTINCT language) FILTER (usable) AS languages,
    first(language ORDER BY uses DESC, language) FILTER (usable) AS main_language,
    first(id ORDER BY stars DESC NULLS LAST, id) AS top_repo_id
FROM (
    SELECT *, split_part(name, '/', 1) AS owner,
        count(*) OVER (PARTITION BY owner, language) AS uses
    FROM stored WHERE contains(name, '/')
)
GROUP BY owner
