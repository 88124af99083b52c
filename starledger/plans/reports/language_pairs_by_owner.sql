WITH uses AS (
    SELECT split_part(name, '/', 1) AS owner, language,
        count(*) OVER (PARTITION BY language) AS users
    FROM stored WHERE contains(name, '/') AND usable
    GROUP BY owner, language
)
SELECT a.language AS language_a, b.language AS language_b, count(*) AS owners,
    owners / (a.users + b.users - owners) AS overlap
FROM uses AS a
JOIN uses AS b ON a.owner = b.owner AND a.language < b.language
GROUP BY a.language, b.language, a.users, b.users
