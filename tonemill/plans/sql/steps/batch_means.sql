SELECT
    * EXCLUDE (batch_id, n, loss, accuracy, "precision", recall, f1),
    count(*) AS n_batches,
    sum(n)::BIGINT AS n,
    avg(loss) AS loss,
    avg(accuracy) AS accuracy,
    avg("precision") AS "precision",
    avg(recall) AS recall,
    avg(f1) AS f1
FROM $input
GROUP BY ALL
