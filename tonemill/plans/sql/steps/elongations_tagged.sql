-- DuckDB's patterns have no backreferences, so each character is compared with its neighbours.
SELECT * EXCLUDE (chars) REPLACE (
    array_to_string(
        list_transform(chars, lambda c, i: CASE
            WHEN c IN ('', chr(10)) THEN c
            WHEN c = chars[i - 1] AND c IN (chars[i - 2], chars[i + 1]) THEN ''
            WHEN c = chars[i + 1] AND c = chars[i + 2] THEN c || ' <elong> '
            ELSE c
        END),
        ''
    ) AS text
)
FROM (SELECT *, CASE WHEN text IS NOT NULL THEN ['', ''] || regexp_extract_all(text, '(?s).') END AS chars FROM $input)
