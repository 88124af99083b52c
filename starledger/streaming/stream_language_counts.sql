SELECT language, count(*) AS repo_count, coalesce(sum(stars), 0)::BIGINT AS total_stars,
    (row_number() OVER (ORDER BY count(*) DESC, language))::INT AS place
FROM (FROM accepted QUALIFY seq = max(seq) OVER (PARTITION BY id))
GROUP BY language
