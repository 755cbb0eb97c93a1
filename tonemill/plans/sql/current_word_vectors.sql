SELECT word, line_no, count(*) OVER (PARTITION BY word) AS versions, vector
FROM word_vectors
WHERE word <> '' AND len(vector) = 200 AND len(list_filter(vector, lambda x: isfinite(x))) = 200
QUALIFY line_no = max(line_no) OVER (PARTITION BY word)
