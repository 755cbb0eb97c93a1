SELECT line_no, position, token, stem, coalesce(vector, repeat([0::FLOAT], 200)) AS vector
FROM {{test_posts | steps/post_texts | steps/tokens}}
LEFT JOIN (SELECT word, vector FROM {{current_word_vectors}}) ON word = stem
