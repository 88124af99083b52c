WITH gains AS (
    SELECT r.*, r.stars - b.stars AS gain
    FROM readings AS r JOIN readings AS b ON b.id = r.id AND b.poll_date = r.poll_date - 1
)
SELECT g.*, median(b.gain) AS usual_gain
FROM gains AS g
JOIN gains AS b ON b.id = g.id AND g.poll_date - b.poll_date BETWEEN 1 AND 7
GROUP BY g.id, g.poll_date, g.stars, g.gain
HAVING count(*) >= 3 AND g.gain >= 100 AND g.gain > 5 * usual_gain
