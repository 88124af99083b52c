SELECT seq, sent_at, id
FROM decoded
QUALIFY seq = min(seq) OVER (PARTITION BY sent_at::DATE, value)
