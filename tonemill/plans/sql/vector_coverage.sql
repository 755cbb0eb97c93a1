WITH both_tables AS (SELECT 'posts' AS source, * FROM posts UNION ALL SELECT 'test_posts', * FROM test_posts),
looked_up AS (
    SELECT
        source, line_no, stem,
        stem IN (SELECT word FROM {{current_word_vectors}}) AS has_vector,
        stem IN (SELECT word FROM {{vocabulary_ids}}) AS in_vocabulary
    FROM {{both_tables | steps/post_texts | steps/tokens}}
)
SELECT
    source,
    count(stem) AS n_tokens,
    count(*) FILTER (has_vector) AS tokens_with_vector,
    count(*) FILTER (in_vocabulary) AS tokens_in_vocabulary,
    count(DISTINCT stem) AS n_stems,
    count(DISTINCT stem) FILTER (has_vector) AS stems_with_vector,
    count(DISTINCT line_no) - count(DISTINCT line_no) FILTER (has_vector) AS posts_without_vector
FROM (SELECT unnest(['posts', 'test_posts']) AS source) LEFT JOIN looked_up USING (source)
GROUP BY ALL
