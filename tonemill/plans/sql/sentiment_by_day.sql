SELECT
    posted_at::DATE AS post_day,
    count(*) AS n_posts,
    count(tweet) AS n_scored,
    count(*) FILTER (prediction = 1) AS n_positive,
    avg(probability) AS mean_probability
FROM {{posts | steps/post_texts | steps/cnn_scored | steps/timed}}
GROUP BY ALL
