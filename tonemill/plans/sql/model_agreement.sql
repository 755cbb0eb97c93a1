WITH cells AS (
    SELECT (i // 4)::INTEGER AS label, (i // 2 % 2)::INTEGER AS mlp_prediction, (i % 2)::INTEGER AS cnn_prediction
    FROM range(8) AS numbers(i)
),
pairs AS (
    SELECT
        line_no,
        label,
        max(prediction) FILTER (model_name = 'mlp') AS mlp_prediction,
        max(prediction) FILTER (model_name = 'cnn') AS cnn_prediction,
        max(probability) - min(probability) AS gap
    FROM {{posts | steps/post_texts | steps/usable | steps/scored_by_both}}
    GROUP BY ALL
)
SELECT label, mlp_prediction, cnn_prediction, count(line_no) AS n_posts, avg(gap) AS mean_gap
FROM cells LEFT JOIN pairs USING (label, mlp_prediction, cnn_prediction)
GROUP BY ALL
