SELECT seq, sent_at, record.* FROM decoded
