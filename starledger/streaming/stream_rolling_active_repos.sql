SELECT sent_at::DATE - range::INT AS window_start, language, count(DISTINCT id) AS repos
FROM accepted, range(7)
GROUP BY ALL
