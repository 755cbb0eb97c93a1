WITH uncleaned AS (FROM $input),
occurrences AS MATERIALIZED (
    SELECT
        * EXCLUDE (text, tweet),
        unnest(range(token_count))::INTEGER AS position,
        unnest(string_split(text, ' ')) AS token
    FROM {{uncleaned | steps/cleaned}}
)
FROM occurrences JOIN {{occurrences | steps/stems}} USING (token)
