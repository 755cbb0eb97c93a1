WITH raw_texts AS (FROM $input)
SELECT *, len(string_split(text, ' '))::INTEGER AS token_count
FROM {{raw_texts | steps/tagged | steps/contractions_expanded | steps/letters_kept}}
