SELECT seq, sent_at, id, usable AS accepted, doc AS payload
FROM decoded
WHERE id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY id)
    OR seq = max(seq) FILTER (usable) OVER (PARTITION BY id)
