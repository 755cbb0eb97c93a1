WITH decoded AS (
    SELECT line_no, file_name, array_to_string(
        list_transform(regexp_extract_all(hex(record_bytes), '..'), lambda byte: chr(('0x' || byte)::INTEGER)), ''
    ) AS record
    FROM post_lines
),
split AS (
    SELECT *, list_transform(
        regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM decoded
)
SELECT *, try_cast(fields[1] AS INTEGER) AS polarity, try_cast(fields[2] AS BIGINT) AS post_id, CASE
    WHEN regexp_full_match(record, '[ \t]*') THEN 'blank'
    WHEN NOT regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),){6}') THEN 'bad_fields'
    WHEN fields[1] IS NOT NULL AND (polarity IS NULL OR NOT regexp_full_match(fields[1], '-?[0-9]+')) THEN 'bad_number'
    WHEN fields[2] IS NOT NULL AND (post_id IS NULL OR NOT regexp_full_match(fields[2], '-?[0-9]+')) THEN 'bad_number'
END AS reason
FROM split
