-- Needs a common table expression "vectors" of word and vector.
WITH to_pool AS MATERIALIZED (FROM $input),
dimensions AS (
    SELECT line_no, token_count, unnest(range(200)) AS i, unnest(vector)::DOUBLE AS x
    FROM {{to_pool | steps/tokens}} JOIN (SELECT word, vector FROM vectors) ON word = stem
),
means AS (
    SELECT line_no, list(mean ORDER BY i) AS means
    FROM (SELECT line_no, i, (sum(x) / any_value(token_count))::FLOAT AS mean FROM dimensions GROUP BY ALL)
    GROUP BY ALL
)
SELECT to_pool.*, CASE WHEN text IS NOT NULL THEN coalesce(means, repeat([0::FLOAT], 200)) END AS features
FROM to_pool LEFT JOIN means USING (line_no)
