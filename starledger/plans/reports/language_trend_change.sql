SELECT language,
    count(*) FILTER (age <= 30) AS recent_count,
    count(*) FILTER (age > 30) AS previous_count,
    recent_count / nullif(sum(recent_count) OVER (), 0) AS recent_share,
    previous_count / nullif(sum(previous_count) OVER (), 0) AS previous_share,
    (recent_count - previous_count) / nullif(previous_count, 0) AS growth
FROM (SELECT language, DATE '2023-12-31' - created_date AS age FROM stored)
WHERE age <= 61
GROUP BY language
