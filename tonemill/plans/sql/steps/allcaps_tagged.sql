WITH loud_runs AS (
    SELECT
        *,
        regexp_split_to_array(text, '[^a-z0-9()<>'' `-]{2,}') AS gaps,
        list_transform(regexp_extract_all(text, '[^a-z0-9()<>'' `-]{2,}'), lambda run: run || ' <allcaps> ') AS matches
    FROM $input
)
FROM {{loud_runs | steps/matches_lowered}}
