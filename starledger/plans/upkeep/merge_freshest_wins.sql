SELECT record.*, seq
FROM (FROM stored UNION ALL FROM accepted)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_micros DESC NULLS LAST, seq DESC NULLS LAST
) = 1
