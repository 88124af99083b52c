SELECT period, language, count(*) AS repo_count, sum(stars)::BIGINT AS total_stars,
    repo_count / sum(repo_count) FILTER (language IS NULL) OVER (PARTITION BY period) AS repo_share
FROM (
    SELECT unnest([left(created_at, 7), left(created_at, 4), 'all']) AS period, language, stars
    FROM catalogue WHERE usable
)
GROUP BY period, ROLLUP (language)
