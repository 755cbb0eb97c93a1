SELECT * FROM $input WHERE label IN (0, 1) AND text IS NOT NULL
