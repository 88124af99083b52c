-- The inputs as the jobs read them. Timestamps become UTC wall-clock times.
WITH messages AS (
    SELECT seq, timezone('UTC', sent_at) AS sent_at, value,
        CASE WHEN json_valid(text)
            THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc
    FROM (SELECT *, try(decode(value)) AS text FROM repo_messages)
),
payloads AS (
    SELECT *,
        CASE WHEN json_type(doc, '$.id') LIKE '%INT'
            THEN try_cast(doc ->> 'id' AS BIGINT) END AS id,
        doc ->> 'name' AS name,
        CASE WHEN json_type(doc, '$.stars') LIKE '%INT'
            THEN try_cast(doc ->> 'stars' AS BIGINT) END AS stars,
        CASE WHEN json_type(doc, '$.forks') LIKE '%INT'
            THEN try_cast(doc ->> 'forks' AS BIGINT) END AS forks,
        doc ->> 'language' AS language,
        doc ->> 'created_at' AS created_at,
        doc ->> 'updated_at' AS updated_at,
        doc ->> 'url' AS url
    FROM messages
),
records AS NOT MATERIALIZED (
    SELECT *,
        struct_pack(id, name, stars, forks, language, created_at, updated_at, url) AS record,
        coalesce(language NOT IN ('Unknown', 'null'), false) AS usable,
        CASE WHEN regexp_matches(created_at, '^\d{4}-\d\d-\d\d([T ]|$)')
            THEN try_cast(left(created_at, 10) AS DATE) END AS created_date,
        [
            CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                    || '(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?')
                THEN epoch_us(try_cast(
                    text || if(regexp_matches(text, '(Z|[+-]..:..)$'), '', 'Z') AS TIMESTAMPTZ))
            END
            FOR text IN [created_at, updated_at]
        ] AS instants,
        instants[1] AS created_micros,
        instants[2] AS updated_micros
    FROM (
        SELECT 'stored' AS feed, * FROM stored_repos
        UNION ALL BY NAME
        SELECT 'polls' AS feed, * REPLACE (timezone('UTC', polled_at) AS polled_at)
        FROM repo_sightings
        UNION ALL BY NAME
        SELECT 'log' AS feed, * FROM payloads
    )
),
stored AS (SELECT * FROM records WHERE feed = 'stored'),
decoded AS (SELECT * FROM records WHERE feed = 'log'),
accepted AS (SELECT * FROM decoded WHERE usable AND id IS NOT NULL),
sightings AS (SELECT DISTINCT *, polled_at::DATE AS poll_date FROM records WHERE feed = 'polls'),
catalogue AS (
    SELECT id, full_name AS name, stargazers_count AS stars, forks_count AS forks, language,
        strftime(timezone('UTC', c.created_at), '%Y-%m-%dT%H:%M:%S+00:00') AS created_at,
        strftime(timezone('UTC', c.updated_at), '%Y-%m-%dT%H:%M:%S+00:00') AS updated_at,
        html_url AS url,
        timezone('UTC', c.created_at)::DATE AS created_date,
        coalesce(language NOT IN ('Unknown', 'null'), false) AS usable
    FROM repo_catalog AS c
),
readings AS (
    SELECT id, poll_date, arg_max(stars, seq) AS stars FROM sightings WHERE stars >= 0 GROUP BY ALL
),
poll_days AS (
    SELECT poll_date, row_number() OVER (ORDER BY poll_date) AS day_number
    FROM sightings GROUP BY poll_date
),
daily_lists AS (
    SELECT *, (row_number() OVER (PARTITION BY poll_date ORDER BY stars DESC, id))::INT AS place
    FROM (FROM sightings QUALIFY seq = max(seq) OVER (PARTITION BY poll_date, id))
    WHERE stars > 500 AND created_date > poll_date - 30
    QUALIFY place <= 10
)
