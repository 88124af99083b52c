WITH repos AS (
    FROM (FROM stored UNION ALL FROM accepted)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST) = 1
)
SELECT report, language, count(*) AS repo_count,
    (row_number() OVER (PARTITION BY report ORDER BY count(*) DESC, language))::INT AS place
FROM (
    SELECT 'top' AS report, language FROM repos
    UNION ALL
    SELECT 'recent', language FROM repos WHERE created_date >= DATE '2023-12-29'
)
GROUP BY report, language
QUALIFY report = 'recent' OR place <= 10
