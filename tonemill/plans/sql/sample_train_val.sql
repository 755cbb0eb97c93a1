SELECT line_no, position, if(position < 8000, 'val', 'train') AS split, label, tweet
FROM {{posts | steps/post_texts | steps/shuffled}}
WHERE position < 33000
