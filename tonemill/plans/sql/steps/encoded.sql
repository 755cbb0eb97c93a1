-- Needs a common table expression "vocabulary" of word and token_id.
WITH to_encode AS MATERIALIZED (SELECT *, (SELECT count(*) FROM vocabulary) AS unknown_id FROM $input),
id_lists AS (
    SELECT line_no, list(coalesce(token_id, unknown_id) ORDER BY position) AS ids
    FROM {{to_encode | steps/tokens}} LEFT JOIN vocabulary ON word = stem
    GROUP BY ALL
)
SELECT to_encode.*, CASE WHEN ids IS NOT NULL THEN list_resize(ids, 40, unknown_id + 1) END AS token_ids
FROM to_encode LEFT JOIN id_lists USING (line_no)
