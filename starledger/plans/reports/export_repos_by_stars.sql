SELECT id, name, language, stars, row_number() OVER ranking AS place,
    (sum(coalesce(stars, 0)) OVER ranking)::BIGINT AS stars_so_far
FROM stored_repos
WINDOW ranking AS (ORDER BY stars DESC NULLS LAST, id)
