WITH watched AS (
    SELECT min(age) AS entry, min(age) FILTER (stars > 500) AS passed_at,
        coalesce(passed_at, max(age)) AS exit
    FROM (
        SELECT id, r.stars, poll_date - created_date AS age
        FROM readings AS r JOIN catalogue USING (id)
    )
    WHERE age >= 0
    GROUP BY id
    HAVING arg_min(stars, age) <= 500
)
SELECT age_days, count(*) AS at_risk, count(*) FILTER (passed_at = age_days) AS passed,
    1 - product(1 - passed / at_risk) OVER (ORDER BY age_days) AS share_passed
FROM (SELECT DISTINCT passed_at::INT AS age_days FROM watched)
JOIN watched ON entry < age_days AND age_days <= exit
GROUP BY age_days
