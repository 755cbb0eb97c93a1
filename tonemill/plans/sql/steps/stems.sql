-- Porter's algorithm on distinct tokens. "Y" is a y that acts as a consonant. A stem has measure 1 or more if it is
-- at least r1 long, and measure 2 or more if it is at least r2 long.
WITH marked AS (
    SELECT
        token,
        substr(regexp_replace(' ' || token, '([ aeiouy])y', '\1Y', 'g'), 2) AS w,
        nullif(length(regexp_extract(w, '^.*?[aeiouy][^aeiouy]')), 0) AS r1,
        nullif(length(regexp_extract(w, '^(.*?[aeiouy][^aeiouy]){2}')), 0) AS r2
    FROM (SELECT DISTINCT token FROM $input)
),
step_1a AS (
    SELECT * REPLACE (CASE
        WHEN w LIKE '_ies' THEN left(w, -1)
        WHEN w LIKE '%ies' OR w LIKE '%sses' THEN left(w, -2)
        WHEN w LIKE '%s' AND w NOT LIKE '%ss' THEN left(w, -1)
        ELSE w
    END AS w)
    FROM marked
),
step_1b AS (
    SELECT * EXCLUDE (base) REPLACE (CASE
        WHEN w LIKE '_ied' THEN left(w, -1)
        WHEN w LIKE '%ied' THEN left(w, -2)
        WHEN w LIKE '%eed' THEN if(length(w) - 3 >= r1, left(w, -1), w)
        WHEN base = w OR NOT regexp_matches(base, '[aeiouy]') THEN w
        WHEN regexp_matches(base, '(at|bl|iz)$') THEN base || 'e'
        WHEN regexp_matches(base, '[^aeiouylsz]$') AND lower(base[-1]) = base[-2] THEN left(base, -1)
        WHEN base SIMILAR TO '[^aeiouy]+[aeiouy][^aeiouywxY]|[aeiouy][^aeiouy]' THEN base || 'e'
        ELSE base
    END AS w)
    FROM (SELECT *, regexp_replace(w, '(ed|ing)$', '') AS base FROM step_1a)
),
step_1c AS (SELECT * REPLACE (regexp_replace(w, '(..)y$', '\1i') AS w) FROM step_1b),
step_2_alli AS (SELECT * REPLACE (if(w LIKE '%alli' AND length(w) - 4 >= r1, left(w, -2), w) AS w) FROM step_1c),
step_2 AS (
    SELECT token, r1, r2, CASE
        WHEN w LIKE '%logi' AND length(w) - 3 >= r1 THEN left(w, -1)
        WHEN ending <> '' AND length(w) - length(ending) >= r1 THEN left(w, -length(ending)) || endings[ending]
        ELSE w
    END AS w
    FROM (
        SELECT
            *,
            MAP {
                'ational': 'ate', 'tional': 'tion', 'enci': 'ence', 'anci': 'ance', 'izer': 'ize', 'bli': 'ble',
                'entli': 'ent', 'eli': 'e', 'ousli': 'ous', 'ization': 'ize', 'ation': 'ate', 'ator': 'ate',
                'alism': 'al', 'iveness': 'ive', 'fulness': 'ful', 'ousness': 'ous', 'aliti': 'al', 'iviti': 'ive',
                'biliti': 'ble', 'fulli': 'ful'
            } AS endings,
            regexp_extract(w, '(' || array_to_string(map_keys(endings), '|') || ')$') AS ending
        FROM step_2_alli
    )
),
step_3 AS (
    SELECT token, r1, r2, CASE
        WHEN ending <> '' AND length(w) - length(ending) >= r1 THEN left(w, -length(ending)) || endings[ending]
        ELSE w
    END AS w
    FROM (
        SELECT
            *,
            MAP {
                'icate': 'ic', 'ative': '', 'alize': 'al', 'iciti': 'ic', 'ical': 'ic', 'ful': '', 'ness': ''
            } AS endings,
            regexp_extract(w, '(' || array_to_string(map_keys(endings), '|') || ')$') AS ending
        FROM step_2
    )
),
step_4 AS (
    SELECT token, r1, r2, if(length(base) >= r2, base, w) AS w
    FROM (
        SELECT *, regexp_replace(
            w, '(?:al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|([st])ion|ou|ism|ate|iti|ous|ive|ize)$', '\1'
        ) AS base
        FROM step_3
    )
),
step_5a AS (
    SELECT * REPLACE (CASE
        WHEN w NOT LIKE '%e' THEN w
        WHEN length(w) - 1 >= r2 THEN left(w, -1)
        WHEN regexp_matches(w, '([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])e$') THEN w
        ELSE if(length(w) - 1 >= r1, left(w, -1), w)
    END AS w)
    FROM step_4
)
SELECT token, CASE
    WHEN length(token) < 3 THEN token
    WHEN token IN ('sky', 'news', 'howe', 'proceed', 'exceed', 'succeed', 'inning', 'outing', 'canning') THEN token
    WHEN token IN ('innings', 'outings', 'cannings') THEN left(token, -1)
    WHEN token IN ('dying', 'lying', 'tying') THEN token[1] || 'ie'
    WHEN token = 'skies' THEN 'sky'
    ELSE lower(if(w LIKE '%ll' AND length(w) - 1 >= r2, left(w, -1), w))
END AS stem
FROM step_5a
