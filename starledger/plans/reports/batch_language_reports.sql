SELECT report, language, count(*) AS repo_count,
    (row_number() OVER (PARTITION BY report ORDER BY count(*) DESC, language))::INT AS place
FROM (
    SELECT 'top' AS report, language FROM stored
    UNION ALL
    SELECT 'recent', language FROM stored WHERE created_date >= DATE '2023-12-01'
)
GROUP BY report, language
QUALIFY report = 'recent' OR place <= 10
