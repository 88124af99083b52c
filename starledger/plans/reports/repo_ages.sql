SELECT id, created_date, (DATE '2023-12-31' - created_date)::INT AS age_days,
    coalesce(age_days < 30, false) AS new_for_search,
    coalesce(age_days <= 30, false) AS new_for_report
FROM stored
