SELECT stem, row_number() OVER (ORDER BY occurrences DESC, stem)::INTEGER AS rank_no, occurrences, n_posts
FROM {{build_vocabulary}}
WHERE stem NOT IN (SELECT word FROM {{current_word_vectors}})
QUALIFY rank_no <= 100
