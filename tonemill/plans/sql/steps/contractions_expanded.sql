WITH whole_texts AS (SELECT *, CASE WHEN text IS NOT NULL THEN [''] END AS gaps, [text] AS matches FROM $input)
SELECT * REPLACE (
    text.regexp_replace('[\n\t\x08\r]', ' ', 'g')
        .replace('won''t', 'will not')
        .replace('can''t', 'can not')
        .replace('i''m', 'i am')
        .replace('ain''t', 'is not')
        .regexp_replace('([\pL\pN_])''ll', '\1 will', 'g')
        .regexp_replace('([\pL\pN_])n''t', '\1 not', 'g')
        .regexp_replace('([\pL\pN_])''ve', '\1 have', 'g')
        .regexp_replace('([\pL\pN_])''s', '\1 is', 'g')
        .regexp_replace('([\pL\pN_])''re', '\1 are', 'g')
        .regexp_replace('([\pL\pN_])''d', '\1 would', 'g') AS text
)
FROM {{whole_texts | steps/matches_lowered}}
