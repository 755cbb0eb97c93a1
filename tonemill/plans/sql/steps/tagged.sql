WITH untagged AS (FROM $input)
FROM {{
    untagged | steps/urls_tagged | steps/users_tagged | steps/numbers_tagged | steps/emoticons_tagged
    | steps/punctuation_stripped | steps/hashtags_expanded | steps/allcaps_tagged | steps/elongations_tagged
}}
