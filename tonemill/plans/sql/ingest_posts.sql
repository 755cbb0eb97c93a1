SELECT
    line_no, file_name, polarity, post_id,
    fields[3] AS posted, fields[4] AS search_term, fields[5] AS user_name, fields[6] AS tweet
FROM {{steps/post_records}}
WHERE reason IS NULL
