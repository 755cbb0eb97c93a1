WITH scores AS (SELECT * EXCLUDE (line_no) FROM {{steps/all_scores}})
SELECT * FROM {{scores | steps/metrics}}
