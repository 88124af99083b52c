WITH gaps AS (
    SELECT id, lag(poll_date) OVER (PARTITION BY id ORDER BY poll_date) + 1 AS gap_start,
        poll_date - 1 AS gap_end, (gap_end - gap_start + 1)::INT AS missing_days
    FROM sightings
)
SELECT *,
    (missing_days - (
        SELECT count(*) FROM poll_days WHERE poll_date BETWEEN gap_start AND gap_end
    ))::INT AS outage_days
FROM gaps
WHERE missing_days > 0
