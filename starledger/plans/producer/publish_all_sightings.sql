SELECT seq, to_json(record)::VARCHAR AS payload, record.* FROM records WHERE feed = 'polls'
