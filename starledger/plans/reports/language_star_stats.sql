SELECT language, count(*) AS repo_count,
    coalesce(sum(stars), 0)::BIGINT AS total_stars,
    coalesce(sum(forks), 0)::BIGINT AS total_forks,
    avg(stars) AS mean_stars,
    median(stars) AS median_stars,
    count(*) FILTER (stars > 500) AS popular_repos,
    total_stars / nullif(sum(total_stars) OVER (), 0) AS star_share
FROM stored_repos
GROUP BY language
