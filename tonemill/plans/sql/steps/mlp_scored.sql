WITH vectors AS (FROM {{current_word_vectors}}),
to_score AS (FROM $input),
inputs AS MATERIALIZED (FROM {{to_score | steps/pooled}}),
units AS (SELECT * REPLACE (weights::DOUBLE[] AS weights) FROM model_weights WHERE model_name = 'mlp'),
layer_1 AS (
    SELECT line_no, list(tanh(bias + list_dot_product(weights, features::DOUBLE[])) ORDER BY unit_no) AS outputs
    FROM inputs JOIN units ON layer_no = 1
    WHERE features IS NOT NULL
    GROUP BY ALL
),
layer_2 AS (
    SELECT line_no, list(tanh(bias + list_dot_product(weights, outputs)) ORDER BY unit_no) AS outputs
    FROM layer_1 JOIN units ON layer_no = 2
    GROUP BY line_no
),
layer_3 AS (
    SELECT line_no, 1 / (1 + exp(-round(bias + list_dot_product(weights, outputs), 10))) AS probability
    FROM layer_2 JOIN units ON layer_no = 3
)
SELECT inputs.* EXCLUDE (features), 'mlp' AS model_name, probability, (probability > 0.5)::INTEGER AS prediction
FROM inputs LEFT JOIN layer_3 USING (line_no)
