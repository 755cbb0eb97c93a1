SELECT line_no, text AS tagged FROM {{posts | steps/post_texts | steps/hashtags_expanded}}
