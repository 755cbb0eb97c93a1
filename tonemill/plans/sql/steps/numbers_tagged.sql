SELECT * REPLACE (regexp_replace(text, '[-+]?\.*\p{Nd}[:,.\p{Nd}]*', ' <number> ', 'g') AS text)
FROM $input
