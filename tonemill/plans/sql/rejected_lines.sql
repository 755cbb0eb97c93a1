SELECT 'post_lines' AS source, line_no, reason FROM {{steps/post_records}} WHERE reason IS NOT NULL
UNION ALL
SELECT 'vector_lines', line_no, reason FROM {{steps/vector_records}} WHERE reason IS NOT NULL
