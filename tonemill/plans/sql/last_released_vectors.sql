SELECT word, line_no, vector
FROM {{steps/vector_records}}
WHERE reason IS NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY word)
