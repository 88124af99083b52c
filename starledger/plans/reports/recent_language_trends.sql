SELECT language, count(*) AS repo_count
FROM stored
WHERE DATE '2023-12-31' - created_date <= 30
GROUP BY language
ORDER BY repo_count DESC, language NULLS LAST
