SELECT record.*, seq, sent_at
FROM (FROM stored UNION ALL FROM accepted WHERE sent_at < TIMESTAMP '2024-01-15')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST) = 1
