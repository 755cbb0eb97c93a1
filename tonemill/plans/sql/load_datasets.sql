WITH records AS (FROM {{ingest_posts | steps/post_texts}} WHERE label IS NOT NULL),
corpus AS (FROM records WHERE file_name <> 'test.csv')
SELECT line_no, split, label, tweet FROM {{corpus | steps/shuffled}}
UNION ALL
SELECT line_no, 'test', label, tweet FROM records WHERE file_name = 'test.csv'
