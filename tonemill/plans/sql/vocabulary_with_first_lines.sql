SELECT stem, count(*) AS occurrences, count(DISTINCT line_no) AS n_posts, min(line_no) AS first_line_no
FROM {{tokenize_posts}}
GROUP BY ALL
