SELECT
    date_trunc('hour', posted_at) AS hour_start,
    count(*) AS n_scored,
    count(*) FILTER (prediction = 1) AS n_positive,
    avg(probability) AS mean_probability
FROM {{posts | steps/post_texts | steps/mlp_scored | steps/timed}}
WHERE tweet IS NOT NULL AND posted_at IS NOT NULL
GROUP BY ALL
