-- Joins the gaps with the lower-cased matches. DuckDB's lower() knows neither the dotted I nor the final sigma.
SELECT * EXCLUDE (gaps, matches) REPLACE (
    array_to_string(
        list_transform(gaps, lambda gap, i: gap || lower(
            regexp_replace(
                replace(coalesce(matches[i], ''), 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}])Σ($|\PL)', '\1ς\2', 'g'
            )
        )),
        ''
    ) AS text
)
FROM $input
