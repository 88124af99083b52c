SELECT date_trunc('hour', sent_at) AS hour_start, language, count(*) AS messages,
    count(DISTINCT id) AS repos, max(stars) AS max_stars
FROM accepted
GROUP BY ALL
