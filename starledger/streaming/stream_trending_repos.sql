SELECT id, (row_number() OVER (ORDER BY stars DESC, id))::INT AS place, name, stars, language
FROM (FROM accepted QUALIFY seq = max(seq) OVER (PARTITION BY id))
WHERE stars > 500 AND created_date > DATE '2023-12-29'
QUALIFY place <= 10
