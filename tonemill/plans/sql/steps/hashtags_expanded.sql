WITH hashtags AS (
    SELECT
        *,
        regexp_split_to_array(text, '#[^\t-\r\x1c-\x1f\x85\pZ]+') AS gaps,
        list_transform(
            regexp_extract_all(text, '#([^\t-\r\x1c-\x1f\x85\pZ]+)', 1),
            lambda body: ' <hashtag> ' || CASE
                WHEN upper(body) = body AND NOT regexp_matches(body, '[ßﬀ-ﬆ]') THEN body || ' <allcaps> '
                ELSE regexp_replace(body, '([^A-Z])([A-Z])', '\1 \2', 'g')
            END
        ) AS matches
    FROM $input
)
FROM {{hashtags | steps/matches_lowered}}
