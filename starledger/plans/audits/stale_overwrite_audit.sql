SELECT seq, id,
    (max(updated_micros) OVER log - updated_micros) // 1000000 AS seconds_behind,
    lead(seq) OVER log IS NULL AS still_current
FROM accepted
WINDOW log AS (PARTITION BY id ORDER BY seq)
QUALIFY updated_micros < max(updated_micros) OVER log
