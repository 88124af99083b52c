SELECT sent_at::DATE AS sent_date, count(*) AS messages,
    count(*) FILTER (value IS NULL) AS null_payloads,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS payload_bytes,
    min(seq) AS min_seq, max(seq) AS max_seq
FROM messages
GROUP BY sent_date
