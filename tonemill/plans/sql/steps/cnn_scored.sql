WITH matrix AS MATERIALIZED (FROM {{embedding_matrix}}),
vocabulary AS (SELECT word, token_id FROM matrix WHERE kind = 'word'),
to_score AS (FROM $input),
inputs AS MATERIALIZED (FROM {{to_score | steps/encoded}}),
units AS (
    SELECT layer_no, unit_no, bias, weights::DOUBLE[] AS weights, len(weights) // 200 AS width
    FROM model_weights
    WHERE model_name = 'cnn'
),
products AS MATERIALIZED (
    SELECT
        token_id, unit_no, width, k,
        list_dot_product(weights[k * 200 + 1 : k * 200 + 200], vector::DOUBLE[]) AS product
    FROM matrix JOIN (SELECT *, unnest(range(width)) AS k FROM units) ON layer_no = 1
),
responses AS (
    SELECT line_no, unit_no, position - k AS window_no, sum(product) AS response
    FROM (SELECT line_no, unnest(range(40)) AS position, unnest(token_ids) AS token_id FROM inputs)
    JOIN products USING (token_id)
    WHERE position - k BETWEEN 0 AND 40 - width
    GROUP BY ALL
),
filter_values AS (
    SELECT line_no, unit_no, greatest(max(response + bias), 0) AS value
    FROM responses JOIN (SELECT unit_no, bias FROM units WHERE layer_no = 1) USING (unit_no)
    GROUP BY ALL
),
outputs AS (
    SELECT line_no, 1 / (1 + exp(-round(any_value(bias) + sum(weights[unit_no + 1] * value), 10))) AS probability
    FROM filter_values JOIN (SELECT layer_no, bias, weights FROM units) ON layer_no = 2
    GROUP BY ALL
)
SELECT
    inputs.* EXCLUDE (token_ids, unknown_id),
    'cnn' AS model_name,
    probability,
    (probability > 0.5)::INTEGER AS prediction
FROM inputs LEFT JOIN outputs USING (line_no)
