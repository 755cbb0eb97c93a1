WITH words AS MATERIALIZED (
    SELECT token_id, word, vector FROM {{vocabulary_ids}} JOIN {{current_word_vectors}} USING (word)
),
means AS (
    SELECT i, avg(x)::FLOAT AS mean FROM (SELECT unnest(range(200)) AS i, unnest(vector) AS x FROM words) GROUP BY ALL
)
SELECT token_id, 'word' AS kind, word, vector FROM words
UNION ALL
SELECT count(*), 'unk', NULL, (SELECT list(mean ORDER BY i) FROM means) FROM words
UNION ALL
SELECT count(*) + 1, 'pad', NULL, repeat([0::FLOAT], 200) FROM words
