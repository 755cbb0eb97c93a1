WITH history AS (FROM {{training_history | steps/metric_rows}}),
tests AS (SELECT run_id, metric, arg_max(value, epoch) AS test_value FROM history WHERE split = 'test' GROUP BY ALL)
SELECT
    run_id, metric, epoch,
    max(value) FILTER (split = 'train') AS train_value,
    max(value) FILTER (split = 'val') AS val_value,
    test_value
FROM history LEFT JOIN tests USING (run_id, metric)
WHERE split IN ('train', 'val')
GROUP BY ALL
