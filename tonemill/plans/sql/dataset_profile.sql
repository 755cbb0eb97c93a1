WITH splits AS (
    SELECT split, label, text FROM {{posts | steps/post_texts | steps/shuffled}}
    UNION ALL
    SELECT 'test', label, text FROM {{test_posts | steps/post_texts}} WHERE label IS NOT NULL
)
SELECT
    split,
    count(*) AS n_posts,
    count(*) FILTER (usable) AS n_usable,
    count(*) FILTER (usable AND label = 1) AS n_positive,
    sum(if(usable, token_count, 0))::BIGINT AS n_tokens,
    max(200) FILTER (usable) AS feature_width,
    max(40) FILTER (usable) AS sequence_length
FROM (SELECT *, label IN (0, 1) AND text IS NOT NULL AS usable FROM {{splits | steps/cleaned}})
GROUP BY ALL
