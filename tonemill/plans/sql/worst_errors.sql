SELECT
    label,
    row_number() OVER (PARTITION BY label ORDER BY (2 * label - 1) * probability, line_no)::INTEGER AS rank_no,
    line_no,
    probability,
    tweet
FROM {{posts | steps/post_texts | steps/usable | steps/mlp_scored}}
WHERE prediction <> label
QUALIFY rank_no <= 100
