SELECT * REPLACE (regexp_replace(text, '(https?://|www\.)[A-Za-z0-9./+\[\]]*', ' <url> ', 'g') AS text)
FROM $input
