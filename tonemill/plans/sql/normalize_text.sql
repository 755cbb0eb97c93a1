SELECT line_no, text AS normalized FROM {{posts | steps/post_texts | steps/contractions_expanded | steps/letters_kept}}
