SELECT line_no, text AS expanded FROM {{posts | steps/post_texts | steps/contractions_expanded}}
