SELECT line_no, position, split, label FROM {{posts | steps/post_texts | steps/shuffled}}
