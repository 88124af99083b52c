SELECT poll_date, place, record.* FROM daily_lists
