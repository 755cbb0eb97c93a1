SELECT line_no, text AS stripped FROM {{posts | steps/post_texts | steps/punctuation_stripped}}
