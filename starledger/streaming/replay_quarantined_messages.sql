WITH held AS (
    SELECT seq, CASE WHEN json_valid(text) THEN text::JSON END AS whole
    FROM (SELECT seq, try(decode(value)) AS text FROM decoded WHERE NOT usable OR id IS NULL)
), objects AS (
    SELECT seq, if(json_array_length(whole) = 1, whole -> 0, whole) AS object FROM held
), picked AS (
    SELECT seq, [
        json_extract(object, '/' || if(list_contains(json_keys(object), field), field,
            [key FOR key IN json_keys(object) IF lower(key) = field AND strlen(key) = len(key)][1]))
        FOR field IN ['id', 'name', 'stars', 'forks', 'language', 'created_at', 'updated_at', 'url']
    ] AS raw
    FROM objects
), typed AS (
    SELECT seq, [json_extract_string(x, '$') FOR x IN raw] AS texts, [
        CASE WHEN regexp_full_match(x::VARCHAR, '-?[0-9]+|"[0-9]+"')
            THEN try_cast(json_extract_string(x, '$') AS BIGINT) END
        FOR x IN raw
    ] AS numbers
    FROM picked
), recovered AS (
    SELECT seq, numbers[1] AS id, texts[2] AS name, numbers[3] AS stars, numbers[4] AS forks,
        texts[5] AS language, texts[6] AS created_at, texts[7] AS updated_at, texts[8] AS url
    FROM typed WHERE id IS NOT NULL AND language NOT IN ('Unknown', 'null')
)
SELECT *, seq IN (
    SELECT max(seq) FROM (SELECT id, seq FROM accepted UNION ALL SELECT id, seq FROM recovered)
    GROUP BY id
) AS in_table
FROM recovered
