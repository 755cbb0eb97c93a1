WITH scores AS (
    SELECT DISTINCT ON (score_id) *, coalesce(label IN (0, 1) AND probability BETWEEN 0 AND 1, false) AS is_valid
    FROM score_log
)
SELECT
    run_id, epoch, split,
    count(*) FILTER (is_valid AND label = 1 AND probability > 0.5) AS tp,
    count(*) FILTER (is_valid AND label = 0 AND probability > 0.5) AS fp,
    count(*) FILTER (is_valid AND label = 1 AND probability <= 0.5) AS fn,
    count(*) FILTER (is_valid AND label = 0 AND probability <= 0.5) AS tn,
    count(*) FILTER (NOT is_valid) AS skipped
FROM scores
GROUP BY ALL
