SELECT * REPLACE (
    text.regexp_replace('\[\[User[^\n]*\|', ' <user> ', 'g')
        .regexp_replace('@[^\t-\r\x1c-\x1f\x85\pZ]+', ' <user> ', 'g') AS text
)
FROM $input
