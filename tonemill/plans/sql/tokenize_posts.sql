SELECT line_no, position, token, stem FROM {{posts | steps/post_texts | steps/tokens}}
