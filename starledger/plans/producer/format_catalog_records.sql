SELECT * EXCLUDE (created_date, usable) FROM catalogue
