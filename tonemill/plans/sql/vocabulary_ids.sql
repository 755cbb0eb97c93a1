SELECT word, row_number() OVER (ORDER BY word) - 1 AS token_id
FROM {{current_word_vectors}}
WHERE word IN (SELECT stem FROM {{tokenize_posts}})
