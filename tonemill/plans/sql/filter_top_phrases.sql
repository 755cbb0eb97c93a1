WITH words AS MATERIALIZED (
    SELECT token_id, coalesce(word, '[' || upper(kind) || ']') AS word, vector FROM {{embedding_matrix}}
),
units AS (
    SELECT layer_no, unit_no, bias, weights::DOUBLE[] AS weights, (len(weights) // 200)::INTEGER AS width
    FROM model_weights
    WHERE model_name = 'cnn'
),
filters AS (FROM units WHERE layer_no = 1),
products AS MATERIALIZED (
    SELECT token_id, word, unit_no, width, k,
           round(list_dot_product(weights[k * 200 + 1 : k * 200 + 200], vector::DOUBLE[]), 10) AS product
    FROM words, (SELECT *, unnest(range(width)) AS k FROM filters)
),
windows AS (
    SELECT width, token_ids[start : start + width - 1] AS ids, count(*) AS occurrences
    FROM {{sequence_features}}, (SELECT width, unnest(range(1, 42 - width)) AS start FROM filters GROUP BY width)
    WHERE source = 'posts' AND token_ids IS NOT NULL
    GROUP BY ALL
),
phrases AS (
    SELECT unit_no, ids, occurrences, string_agg(word, ' ' ORDER BY k) AS phrase, sum(product) AS total
    FROM (SELECT *, unnest(ids) AS token_id, unnest(range(width)) AS k FROM windows)
    JOIN products USING (token_id, width, k)
    GROUP BY ALL
)
SELECT
    unit_no,
    (row_number() OVER (PARTITION BY unit_no ORDER BY total DESC, phrase))::INTEGER AS rank_no,
    width, phrase, total + bias AS response, occurrences,
    (SELECT weights FROM units WHERE layer_no = 2)[unit_no + 1] AS output_weight
FROM phrases JOIN filters USING (unit_no)
QUALIFY rank_no <= 10
