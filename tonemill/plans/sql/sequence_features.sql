WITH vocabulary AS MATERIALIZED (FROM {{vocabulary_ids}})
SELECT 'posts' AS source, line_no, label, token_ids FROM {{posts | steps/post_texts | steps/encoded}}
UNION ALL
SELECT 'test_posts', line_no, label, token_ids FROM {{test_posts | steps/post_texts | steps/encoded}}
