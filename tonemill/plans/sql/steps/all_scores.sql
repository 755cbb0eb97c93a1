SELECT model_name, 'posts' AS source, line_no, label, probability
FROM {{posts | steps/post_texts | steps/usable | steps/scored_by_both}}
UNION ALL
SELECT model_name, 'test_posts', line_no, label, probability
FROM {{test_posts | steps/post_texts | steps/usable | steps/scored_by_both}}
