SELECT *, tweet AS text, CASE WHEN polarity <> 2 THEN floor(polarity / 4)::INTEGER END AS label
FROM $input
