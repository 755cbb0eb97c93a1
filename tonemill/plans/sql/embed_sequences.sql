WITH positions AS (
    SELECT line_no, unnest(range(40))::INTEGER AS position, unnest(token_ids) AS token_id
    FROM {{sequence_features}}
    WHERE source = 'test_posts' AND token_ids IS NOT NULL
)
SELECT line_no, position, token_id, vector FROM positions JOIN {{embedding_matrix}} USING (token_id)
