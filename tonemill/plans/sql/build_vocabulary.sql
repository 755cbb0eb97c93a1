SELECT stem, count(*) AS occurrences, count(DISTINCT line_no) AS n_posts FROM {{tokenize_posts}} GROUP BY ALL
