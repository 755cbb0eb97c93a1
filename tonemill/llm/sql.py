"""Brute-force DuckDB reference queries used in tests, covering the parts of the corpus queries that SQL can express."""

_WORDS_EXPR = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    )
"""

EMBEDDING_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        list_transform(range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i : i + 2], ' '))
    ) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS own, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
),
links AS (
    SELECT own, other FROM shared JOIN sizes a ON a.doc_id = own JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 90 * (a.n + b.n - shared.n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.own = reached.other
)
SELECT doc_id, any_value(n) AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id
"""

# DuckDB has no CRC-32 function, so the held-out ids must be provided in a `held_out` table.
UNIGRAM_BASELINE = f"""
WITH tokens AS (SELECT doc_id, unnest(list_append({_WORDS_EXPR}, ' ')) AS token FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens ANTI JOIN held_out USING (doc_id) GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, any_value(n) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id
"""

BASE_NOTICES = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words FROM documents
),
places AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM worded),
windows AS (
    SELECT doc_id, place, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS three,
           three || ' ' || lead(word, 3) OVER onward AS four
    FROM places WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
notices AS (
    SELECT doc_id, place, CASE
        WHEN four = 'under the mit license' THEN 'mit'
        WHEN four = 'apache license version 2' THEN 'apache-2'
        WHEN three = 'cc by nc' THEN 'cc-by-nc'
    END AS label FROM windows WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN notices USING (doc_id) GROUP BY doc_id
"""


def build_spelling_variants_query(occurrences_query: str) -> str:
    """Build the spelling variants query over a subquery's ``word`` column, joining on single-character deletions."""
    return f"""
    WITH RECURSIVE words AS (
        SELECT word, count(*) AS n FROM ({occurrences_query}) WHERE length(word) >= 7 GROUP BY word HAVING n >= 2
    ),
    cuts AS (
        SELECT word, n, unnest(
            list_transform(range(length(word) + 1), lambda i: left(word, i) || substr(word, i + 2))
        ) AS rest FROM words
    ),
    near AS (
        SELECT DISTINCT a.word, b.word AS other, b.n FROM cuts a JOIN cuts b USING (rest)
        WHERE length(a.word) <> length(b.word)
           OR len(list_filter(range(1, length(a.word) + 1), lambda i: a.word[i] <> b.word[i])) = 1
    ),
    best AS (
        SELECT word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other, max(n) AS other_n
        FROM near GROUP BY word
    ),
    forms AS (
        SELECT word, if(other_n >= 10 * n, other, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
               if(other_n >= 10 * n, other_n, NULL) AS form_n
        FROM words LEFT JOIN best USING (word)
    ),
    families(word, root) AS (
        SELECT word, word FROM forms WHERE form IS NULL
        UNION ALL SELECT forms.word, root FROM forms JOIN families ON families.word = form
    )
    SELECT word, form, root, n, n_near, form_n FROM forms JOIN families USING (word)
    """


WORD_OCCURRENCES = r"""
SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z\x{C0}-\x{FF}]+'
)) AS word FROM documents
"""

SPELLING_VARIANTS = build_spelling_variants_query(WORD_OCCURRENCES)
