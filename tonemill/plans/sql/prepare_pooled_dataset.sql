WITH vectors AS (FROM {{ingest_word_vectors}}),
splits AS (SELECT *, tweet AS text FROM {{load_datasets}})
SELECT line_no, split, label, features FROM {{splits | steps/pooled}}
