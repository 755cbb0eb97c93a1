WITH records AS MATERIALIZED (
    SELECT line_no, file_name, reason, floor(polarity / 4)::INTEGER AS label, fields[6] AS tweet, tweet AS text,
           coalesce(reason IS NULL AND polarity <> 2 AND label IN (0, 1) AND tweet IS NOT NULL, false) AS usable
    FROM {{steps/post_records}}
),
delivered AS (SELECT line_no, tweet, text FROM records WHERE usable),
outcomes AS (
    FROM records CROSS JOIN (VALUES ('mlp'), ('cnn')) AS models(model_name)
    LEFT JOIN (SELECT line_no, model_name, probability FROM {{delivered | steps/scored_by_both}})
    USING (line_no, model_name)
),
scores AS (SELECT model_name, file_name AS scored_file, label, probability FROM outcomes),
counts AS (
    SELECT
        model_name, file_name,
        count(reason) AS n_rejected,
        count(*) FILTER (reason IS NULL AND NOT usable) AS n_skipped,
        count(probability) AS n,
        count(*) FILTER (label = 1 AND probability > 0.5) AS tp,
        count(*) FILTER (label = 0 AND probability > 0.5) AS fp,
        count(*) FILTER (label = 1 AND probability <= 0.5) AS fn,
        count(*) FILTER (label = 0 AND probability <= 0.5) AS tn
    FROM outcomes
    GROUP BY ALL
)
SELECT counts.*, loss, accuracy, "precision", recall, f1
FROM counts LEFT JOIN {{scores | steps/metrics}} AS metrics
ON counts.model_name = metrics.model_name AND file_name IS NOT DISTINCT FROM scored_file
