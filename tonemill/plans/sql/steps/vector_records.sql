WITH split AS (SELECT line_no, regexp_extract_all(line_text, '[^ \t]+') AS fields FROM vector_lines),
typed AS (
    SELECT line_no, len(fields) AS n_fields, fields[1] AS word, list_transform(fields[2:], lambda field: CASE
        WHEN regexp_full_match(field, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?') THEN try_cast(field AS DOUBLE)
    END) AS vector
    FROM split
)
SELECT line_no, word, vector, CASE
    WHEN n_fields = 0 THEN 'blank'
    WHEN n_fields <> 201 THEN 'bad_fields'
    WHEN len(list_filter(vector, lambda x: isfinite(x))) < 200 THEN 'bad_number'
END AS reason
FROM typed
