SELECT sent_at::DATE AS sent_date, count(*) AS received,
    count(*) FILTER (NOT usable) AS no_language,
    count(*) FILTER (usable AND id IS NULL) AS no_id,
    count(*) FILTER (taken AND earlier IS NULL) AS inserts,
    count(*) FILTER (taken AND earlier IS NOT DISTINCT FROM record) AS repeats,
    count(*) FILTER (taken AND earlier IS NOT NULL AND earlier IS DISTINCT FROM record) AS updates,
    count(DISTINCT id) FILTER (taken) AS repos
FROM (
    SELECT *, usable AND id IS NOT NULL AS taken,
        lag(record) OVER (PARTITION BY id, usable ORDER BY seq) AS earlier
    FROM decoded
)
GROUP BY sent_date
