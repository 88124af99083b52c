SELECT *, to_json(found)::VARCHAR AS payload
FROM (
    SELECT * EXCLUDE (created_date, usable)
    FROM catalogue
    WHERE stars > 500 AND created_date > DATE '2023-12-29'
    ORDER BY stars DESC, id
    LIMIT 10
) AS found
