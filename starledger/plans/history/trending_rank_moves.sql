WITH listed AS (SELECT day_number, id, place FROM daily_lists JOIN poll_days USING (poll_date))
SELECT poll_date, id, place, previous_place,
    CASE
        WHEN previous_place IS NULL THEN 'entered'
        WHEN place IS NULL THEN 'left'
        WHEN place < previous_place THEN 'up'
        WHEN place > previous_place THEN 'down'
        ELSE 'same'
    END AS movement
FROM listed
FULL JOIN (SELECT day_number + 1 AS day_number, id, place AS previous_place FROM listed)
    USING (day_number, id)
JOIN poll_days USING (day_number)
