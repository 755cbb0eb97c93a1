WITH finals AS (
    SELECT run_id, split, metric, arg_max(value, epoch) AS value
    FROM {{training_history | steps/metric_rows}}
    GROUP BY run_id, split, metric
),
sized AS (
    SELECT run_id, model_kind, unnest(['val', 'test']) AS split, CASE
        WHEN model_kind = 'mlp' AND len(layer_sizes) > 0 AND list_count(sizes) = len(sizes)
            THEN list_sum(list_transform(range(1, len(sizes)), lambda i: (sizes[i] + 1) * sizes[i + 1]))
        WHEN model_kind = 'cnn' AND list_count(filter_sizes) = len(filter_sizes)
            THEN num_filters * (list_sum(filter_sizes) * embed_size + 2 * len(filter_sizes)) + 1
                + if(finetune_emb, vocab_size::BIGINT * embed_size, 0)
    END::BIGINT AS parameters
    FROM (SELECT *, ([embed_size] || layer_sizes || [1])::BIGINT[] AS sizes FROM train_runs)
),
results AS (
    SELECT *, round(if(metric = 'loss', -value, value), 9) AS merit
    FROM (SELECT *, unnest(['loss', 'accuracy', 'precision', 'recall', 'f1']) AS metric FROM sized)
    LEFT JOIN finals USING (run_id, split, metric)
)
SELECT
    run_id, split, metric, model_kind, parameters, value,
    coalesce(merit = max(merit) OVER (PARTITION BY split, metric), false) AS is_best
FROM results
