WITH days AS (
    SELECT id, unnest(generate_series(min(poll_date), max(poll_date), INTERVAL 1 DAY))::DATE AS day
    FROM readings GROUP BY id
)
SELECT days.id, day AS poll_date, stars, day = r.poll_date AS observed,
    stars - lag(stars) OVER (PARTITION BY days.id ORDER BY day) AS gain
FROM days ASOF JOIN readings AS r ON r.id = days.id AND r.poll_date <= day
