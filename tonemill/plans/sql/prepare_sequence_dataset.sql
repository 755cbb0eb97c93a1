WITH splits AS MATERIALIZED (SELECT *, tweet AS text FROM {{load_datasets}}),
vocabulary AS MATERIALIZED (
    SELECT word, row_number() OVER (ORDER BY word) - 1 AS token_id
    FROM {{ingest_word_vectors}}
    WHERE word IN (SELECT stem FROM {{splits | steps/tokens}} WHERE split = 'train')
)
SELECT line_no, split, label, token_ids FROM {{splits | steps/encoded}}
