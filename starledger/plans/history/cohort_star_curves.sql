SELECT date_trunc('week', created_date)::DATE AS cohort_week,
    (poll_date - created_date)::INT AS age_days, count(*) AS repos,
    median(r.stars) AS median_stars, count(*) FILTER (r.stars > 500) AS popular_repos
FROM readings AS r JOIN catalogue USING (id)
WHERE age_days BETWEEN 0 AND 30
GROUP BY cohort_week, age_days
