WITH lengths AS MATERIALIZED (SELECT token_count FROM {{clean_posts}} WHERE token_count IS NOT NULL),
bins AS (
    SELECT lo - if(lo = hi, 0.5, 0) AS first_edge, greatest(hi - lo, 1) AS width, unnest(range(10))::INTEGER AS bin_no
    FROM (SELECT min(token_count) AS lo, max(token_count) AS hi FROM lengths HAVING count(*) > 0)
),
edges AS (SELECT bin_no, first_edge + 0.1 * bin_no * width AS low, low + 0.1 * width AS high FROM bins)
SELECT bin_no, low::DOUBLE AS low, high::DOUBLE AS high, count(token_count) AS n_posts
FROM edges LEFT JOIN lengths ON token_count >= low AND (token_count < high OR bin_no = 9)
GROUP BY ALL
