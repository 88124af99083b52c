SELECT record.*, seq FROM accepted QUALIFY seq = max(seq) OVER (PARTITION BY id)
