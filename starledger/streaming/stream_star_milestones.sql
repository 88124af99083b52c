WITH counts AS (
    SELECT id, seq, sent_at, stars,
        max(stars) OVER (
            PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS previous_high
    FROM accepted WHERE stars IS NOT NULL
)
SELECT id, milestone, seq, sent_at, stars, previous_high
FROM counts JOIN (SELECT unnest([500, 1000, 5000, 10000]) AS milestone) ON stars > milestone
QUALIFY seq = min(seq) OVER (PARTITION BY id, milestone) AND previous_high IS NOT NULL
