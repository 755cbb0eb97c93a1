WITH lengths AS (
    SELECT list(token_count ORDER BY token_count) AS sorted FROM {{clean_posts}} WHERE token_count IS NOT NULL
)
SELECT per_mille, len(sorted) AS n_posts, sorted[(per_mille * len(sorted) + 999) // 1000] AS token_count
FROM (SELECT sorted, unnest([500, 900, 950, 990, 999]) AS per_mille FROM lengths WHERE sorted IS NOT NULL)
