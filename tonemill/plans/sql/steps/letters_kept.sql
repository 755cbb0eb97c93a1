SELECT * REPLACE (trim(regexp_replace(text, '[^A-Za-z<>]+', ' ', 'g')) AS text)
FROM $input
