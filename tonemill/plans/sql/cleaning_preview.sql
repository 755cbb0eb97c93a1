WITH first_rows AS (
    SELECT *, row_number() OVER (ORDER BY position)::INTEGER AS preview_no
    FROM {{posts | steps/post_texts | steps/shuffled}}
    WHERE split = 'train'
    QUALIFY preview_no <= 25
)
SELECT preview_no, line_no, tweet, text AS cleaned FROM {{first_rows | steps/cleaned}}
