SELECT line_no, probability, prediction FROM {{posts | steps/post_texts | steps/cnn_scored}}
