SELECT id, min(poll_date) AS first_date, max(poll_date) AS last_date, count(*)::INT AS poll_days,
    min(place) AS best_place, arg_max(stars, poll_date) - arg_min(stars, poll_date) AS star_gain
FROM (
    SELECT *, day_number - row_number() OVER (PARTITION BY id ORDER BY poll_date) AS streak
    FROM daily_lists JOIN poll_days USING (poll_date)
)
GROUP BY id, streak
