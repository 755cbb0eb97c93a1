SELECT
    run_id, epoch, split,
    unnest(['loss', 'accuracy', 'precision', 'recall', 'f1']) AS metric,
    unnest([loss, accuracy, "precision", recall, f1]) AS value
FROM $input
