SELECT id, name, stars, language, created_date, '2023-12-29' AS cutoff
FROM catalogue
WHERE stars > 500 AND created_date > DATE '2023-12-29'
