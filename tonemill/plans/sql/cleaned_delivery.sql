SELECT line_no, file_name, label, text AS cleaned, token_count
FROM {{ingest_posts | steps/post_texts | steps/cleaned}}
WHERE label IS NOT NULL
