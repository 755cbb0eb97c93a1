SELECT
    search_term,
    count(*) AS n_posts,
    sum(label)::BIGINT AS labelled_positive,
    sum(prediction)::BIGINT AS predicted_positive,
    avg((label = prediction)::INTEGER) AS accuracy
FROM {{test_posts | steps/post_texts | steps/usable | steps/cnn_scored}}
GROUP BY ALL
