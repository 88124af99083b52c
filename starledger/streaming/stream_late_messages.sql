SELECT seq, sent_at, max(sent_at) OVER (ORDER BY seq) AS newest_before,
    (epoch_us(newest_before) - epoch_us(sent_at)) // 1000000 AS late_seconds
FROM messages
QUALIFY sent_at < newest_before - INTERVAL 10 MINUTES
