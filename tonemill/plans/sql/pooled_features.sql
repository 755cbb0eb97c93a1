WITH vectors AS (FROM {{current_word_vectors}})
SELECT line_no, label, features FROM {{posts | steps/post_texts | steps/pooled}}
