SELECT
    pad_length,
    count(token_count) AS n_posts,
    count(*) FILTER (token_count > pad_length) AS truncated_posts,
    sum(greatest(token_count - pad_length, 0))::BIGINT AS lost_tokens,
    sum(greatest(pad_length - token_count, 0))::BIGINT AS pad_slots
FROM (SELECT unnest([10, 20, 30, 40, 60, 80, 120]) AS pad_length) LEFT JOIN {{clean_posts}} ON token_count IS NOT NULL
GROUP BY ALL
