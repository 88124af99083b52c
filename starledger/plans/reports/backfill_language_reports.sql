WITH daily_tables AS (
    SELECT report_date, language, created_date
    FROM (SELECT DATE '2024-01-01' + range::INT AS report_date FROM range(28))
    JOIN (FROM stored UNION ALL BY NAME FROM sightings WHERE usable)
        ON coalesce(poll_date, DATE '2024-01-01') <= report_date
    QUALIFY row_number() OVER (PARTITION BY report_date, id ORDER BY seq DESC NULLS LAST) = 1
)
SELECT report_date, language, count(*) AS repo_count,
    count(*) FILTER (created_date >= report_date - 30) AS recent_count,
    (row_number() OVER (PARTITION BY report_date ORDER BY count(*) DESC, language))::INT AS place
FROM daily_tables
GROUP BY report_date, language
