WITH scores AS (
    SELECT model_name, label, probability, CASE
        WHEN token_count <= 5 THEN '1-5'
        WHEN token_count <= 10 THEN '6-10'
        WHEN token_count <= 20 THEN '11-20'
        WHEN token_count <= 40 THEN '21-40'
        ELSE '41+'
    END AS length_band
    FROM {{posts | steps/post_texts | steps/usable | steps/scored_by_both | steps/cleaned}}
)
SELECT model_name, length_band, n, loss, accuracy FROM {{scores | steps/metrics}}
