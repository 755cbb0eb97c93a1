-- Groups by all columns of the input other than label and probability.
SELECT
    * EXCLUDE (tp, fp, fn),
    (n - fp - fn) / n AS accuracy,
    tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM (
    SELECT
        * EXCLUDE (label, probability),
        count(*) AS n,
        avg(-ln(greatest(if(label = 1, probability, 1 - probability), exp(-100)))) AS loss,
        count_if(label = 1 AND probability > 0.5) AS tp,
        count_if(label = 0 AND probability > 0.5) AS fp,
        count_if(label = 1 AND probability <= 0.5) AS fn
    FROM $input
    WHERE label IN (0, 1) AND probability BETWEEN 0 AND 1
    GROUP BY ALL
)
