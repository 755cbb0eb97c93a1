SELECT line_no, text AS cleaned, token_count FROM {{posts | steps/post_texts | steps/cleaned}}
