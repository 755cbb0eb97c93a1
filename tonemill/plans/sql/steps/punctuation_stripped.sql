SELECT * REPLACE (text.replace('/', ' / ').regexp_replace('[.?!:;,()*]+', ' ', 'g') AS text)
FROM $input
