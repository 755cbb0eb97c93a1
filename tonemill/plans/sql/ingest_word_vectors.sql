SELECT word, row_number() OVER (ORDER BY line_no) - 1 AS word_id, vector
FROM {{steps/vector_records}}
WHERE reason IS NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY word)
