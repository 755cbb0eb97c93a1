WITH both_tables AS (SELECT 'posts' AS source, * FROM posts UNION ALL SELECT 'test_posts', * FROM test_posts)
SELECT source, line_no, label, tweet, label IN (0, 1) AND tweet IS NOT NULL AS usable
FROM {{both_tables | steps/post_texts}}
WHERE label IS NOT NULL
