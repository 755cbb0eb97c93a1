SELECT * FROM {{batch_metrics | steps/batch_means}}
