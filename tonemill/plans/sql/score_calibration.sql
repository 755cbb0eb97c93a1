SELECT
    model_name,
    source,
    least(floor(probability * 10), 9)::INTEGER AS bin_no,
    count(*) AS n,
    avg(probability) AS mean_probability,
    avg(label) AS positive_share
FROM {{steps/all_scores}}
GROUP BY ALL
