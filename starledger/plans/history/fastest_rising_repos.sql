SELECT poll_date, id,
    (row_number() OVER (PARTITION BY poll_date ORDER BY gain DESC, id))::INT AS place,
    stars, base_date, gain
FROM (
    SELECT r.*, min(b.poll_date) AS base_date, r.stars - arg_min(b.stars, b.poll_date) AS gain
    FROM readings AS r
    JOIN readings AS b ON b.id = r.id AND r.poll_date - b.poll_date BETWEEN 1 AND 7
    GROUP BY r.id, r.poll_date, r.stars
)
WHERE gain > 0
QUALIFY place <= 10
