WITH scores AS (
    SELECT
        * EXCLUDE (line_no),
        (row_number() OVER (PARTITION BY model_name, source ORDER BY md5('42:' || line_no)) - 1) // 128 AS batch_id
    FROM {{steps/all_scores}}
)
SELECT * FROM {{scores | steps/metrics | steps/batch_means}}
