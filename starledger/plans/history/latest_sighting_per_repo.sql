SELECT record.*, seq, polled_at, count(*) OVER (PARTITION BY id) AS sightings
FROM sightings
QUALIFY seq = max(seq) OVER (PARTITION BY id)
