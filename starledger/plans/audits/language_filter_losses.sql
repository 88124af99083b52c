WITH ends AS (
    SELECT id, max(seq) FILTER (usable) AS kept_seq, arg_max(record, seq) FILTER (usable) AS kept,
        arg_max(record, seq) AS latest
    FROM sightings
    GROUP BY id
    HAVING NOT arg_max(usable, seq)
)
SELECT id, if(kept_seq IS NULL, 'never_stored', 'frozen') AS outcome,
    kept.language AS kept_language, kept.stars AS kept_stars, latest.stars AS latest_stars,
    (
        SELECT count(*) FROM sightings AS s
        WHERE s.id = ends.id AND (kept_seq IS NULL OR s.seq > kept_seq)
    ) AS dropped
FROM ends
