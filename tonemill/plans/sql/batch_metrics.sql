WITH scores AS (SELECT DISTINCT ON (score_id) run_id, epoch, split, batch_id, label, probability FROM score_log)
SELECT * FROM {{scores | steps/metrics}}
