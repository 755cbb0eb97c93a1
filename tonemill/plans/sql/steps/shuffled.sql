SELECT
    *,
    row_number() OVER (ORDER BY md5('42:' || line_no), line_no) - 1 AS position,
    if(position < 8 * count(*) OVER () // 33, 'val', 'train') AS split
FROM $input
WHERE label IS NOT NULL
