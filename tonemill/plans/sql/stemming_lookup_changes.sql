WITH words AS (SELECT word FROM {{current_word_vectors}})
SELECT
    token,
    stem,
    CASE
        WHEN stem NOT IN (FROM words) THEN 'lost'
        WHEN token NOT IN (FROM words) THEN 'gained'
        ELSE 'swapped'
    END AS effect,
    occurrences
FROM (SELECT token, stem, count(*) AS occurrences FROM {{tokenize_posts}} GROUP BY ALL)
WHERE stem <> token AND (stem IN (FROM words) OR token IN (FROM words))
