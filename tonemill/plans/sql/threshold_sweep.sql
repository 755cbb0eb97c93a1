WITH decisions AS (
    SELECT model_name, source, threshold, label, (probability > threshold)::DOUBLE AS probability
    FROM (SELECT *, unnest(range(1, 20)) / 20 AS threshold FROM {{steps/all_scores}})
)
SELECT * EXCLUDE (loss) FROM {{decisions | steps/metrics}}
