SELECT language, count(*) AS repo_count
FROM stored_repos
GROUP BY language
ORDER BY repo_count DESC, language NULLS LAST
LIMIT 10
