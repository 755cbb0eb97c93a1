SELECT DISTINCT token, stem FROM {{tokenize_posts}}
