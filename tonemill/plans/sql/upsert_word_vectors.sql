SELECT
    word,
    CASE WHEN newer.vector IS NULL THEN 'kept' WHEN older.vector IS NULL THEN 'inserted' ELSE 'updated' END AS action,
    coalesce(newer.vector::FLOAT[], older.vector) AS vector
FROM {{current_word_vectors}} AS older FULL JOIN {{ingest_word_vectors}} AS newer USING (word)
