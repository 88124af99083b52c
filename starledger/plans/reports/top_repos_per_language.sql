SELECT language, id,
    (row_number() OVER (PARTITION BY language ORDER BY stars DESC, id))::INT AS place,
    name, stars, forks
FROM stored_repos
WHERE stars IS NOT NULL
QUALIFY place <= 10
