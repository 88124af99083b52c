SELECT seq, id, polled_at, name
FROM sightings AS s
WHERE NOT EXISTS (
    FROM decoded AS m
    WHERE m.id = s.id AND abs(epoch_us(m.sent_at) - epoch_us(s.polled_at)) <= 60000000
)
