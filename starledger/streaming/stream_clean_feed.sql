SELECT seq, record.* FROM decoded WHERE usable
