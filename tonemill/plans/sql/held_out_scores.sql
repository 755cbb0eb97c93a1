SELECT
    line_no,
    mlp.probability AS mlp_probability,
    mlp.prediction AS mlp_prediction,
    cnn.probability AS cnn_probability,
    cnn.prediction AS cnn_prediction
FROM {{test_posts | steps/post_texts | steps/mlp_scored}} AS mlp
JOIN {{test_posts | steps/post_texts | steps/cnn_scored}} AS cnn USING (line_no)
