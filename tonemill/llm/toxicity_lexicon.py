"""Lexicon for the abuse grammar: a short built-in English word list plus insults learned from labelled documents."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.arrays import to_numpy
from tonemill.cluster import materialize
from tonemill.llm import tasks
from tonemill.llm.toxicity_grammar import Symbol
from tonemill.llm.words import Words

# Common English words for each token class, plus clause-ending punctuation and quotation marks.
_BUILT_IN_LEXICON = {
    Symbol.INSULT: "asshole bastard bitch cretin dumbass idiot idiots imbecile jerk moron morons scumbag",
    Symbol.VIOLENCE: "beat burn hurt kill lynch murder punch shoot stab strangle",
    Symbol.INTENSIFIER: "absolute bloody complete damn fucking such total utter",
    Symbol.INTENT: "deserve deserves going gonna i'll must shall should wanna want we'll will",
    Symbol.TARGET: "u y'all you you're yourself yourselves",
    Symbol.POSSESSIVE: "your yours",
    Symbol.PERSON: "children everybody everyone family her him husband kids people wife",
    Symbol.NEGATION: "aren't don't hardly isn't never no nobody not wasn't weren't won't wouldn't",
    Symbol.SAYING: "alleged called claimed claims quoted reported said says shouted wrote",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.CLAUSE_END: ". ! ? ; but",
}
_LINE_SEPARATOR = "\N{LINE SEPARATOR}"
_WORD_TO_SYMBOL = {
    word: symbol
    for symbol, words in _BUILT_IN_LEXICON.items()
    for word in words.split()
}
_WORD_TO_SYMBOL[_LINE_SEPARATOR] = Symbol.LINE_END

_STEM_LENGTHS = range(3, 9)
_MIN_PRECISION = 0.5
_MIN_GAIN = 8.0
_NEAR_BEST_RATIO = 0.9
_RESIDUAL_AFTER_MATCH = 0.9
# Round gains so that floating-point summation order does not affect tie-breaking.
_ROUNDING_DIGITS = 6
_ROUNDING_TOLERANCE = 10.0**-_ROUNDING_DIGITS
_OCCURRENCES_SCHEMA = "doc_id bigint, word int, term int, need double"


@dataclass(frozen=True)
class Lexicon:
    """The built-in words plus additional ``insults`` and their strengths. A term ending in ``*`` is a stem (prefix)."""

    insults: dict[str, float] = field(default_factory=dict)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize the texts and return each token's symbol, strength and text index."""
        tokens = _tokens(texts)
        symbols = _lookup_words(tokens.vocabulary, _WORD_TO_SYMBOL).astype(np.int8)
        learned_strengths = np.max(
            [
                _lookup_words(terms, self.insults)
                for terms in _generate_terms(tokens.vocabulary)
            ],
            axis=0,
        )
        is_learned = (symbols == Symbol.OTHER) & (learned_strengths > 0)
        symbols[is_learned] = Symbol.INSULT
        return (
            symbols[tokens.codes],
            np.where(is_learned, learned_strengths, 1.0)[tokens.codes],
            tokens.owners,
        )

    @classmethod
    def learn(
        cls, examples: DataFrame, max_terms: int = 2**14, max_occurrences: int = 2**20
    ) -> "Lexicon":
        """Learn the words and stems that predict toxicity from materialized examples with ``text`` and ``label``.

        Spark counts all terms and keeps those sufficiently associated with toxic documents as candidates. Most of these
        associations are spurious, such as the rare words of a toxic text and its duplicates. Terms are therefore
        selected greedily, by their gain on documents that earlier terms have not covered, until none beats chance.

        Each pass collects a shortlist of at most ``max_terms`` terms, with at most ``max_occurrences`` occurrences in
        toxic documents, and selects from it as long as no term outside it could rank higher. Spark then re-ranks all
        terms. The two limits therefore affect the number of passes but never the result.
        """
        text_bytes = F.octet_length("text")
        toxic_bytes, total_bytes = examples.agg(
            F.sum(text_bytes * F.col("label")), F.sum(text_bytes)
        ).first()
        base_rate = ((toxic_bytes or 0) + 1) / ((total_bytes or 0) + 2)
        toxic_df = examples.filter("label = 1").select("doc_id", "text")
        chosen = {}
        remaining_df = candidates_df = materialize(
            _prune_candidates(_find_candidate_terms(examples), base_rate)
        )
        while True:
            shortlist, max_excluded_gain = _build_shortlist(
                remaining_df, max_terms, max_occurrences
            )
            find_occurrences = partial(
                _find_occurrences, chosen, shortlist["term"].combine_chunks()
            )
            new_terms = _select_terms_greedily(
                tasks.map_batches(
                    toxic_df, find_occurrences, _OCCURRENCES_SCHEMA
                ).toArrow(),
                shortlist,
                base_rate,
                max_excluded_gain,
            )
            if max_excluded_gain and not new_terms:
                new_terms = _select_next_term(remaining_df, base_rate)
            chosen = chosen | new_terms
            if not (max_excluded_gain and new_terms):
                return cls(chosen)
            recounted_df = candidates_df.drop("uses", "need").join(
                _aggregate_uncovered_occurrences(toxic_df, chosen), "term"
            )
            remaining_df = _prune_candidates(recounted_df, base_rate)


def _tokens(texts: pa.Array) -> Words:
    """Tokenize into lowercase words, punctuation and end-of-line markers. Each distinct raw word is parsed once."""
    delimited = pc.replace_substring(
        texts.fill_null("").cast(pa.string()), "\n", f" {_LINE_SEPARATOR} "
    )
    raw_words = Words.of(pc.binary_join_element_wise(delimited, _LINE_SEPARATOR, " "))
    normalized = pc.replace_substring(pc.utf8_lower(raw_words.vocabulary), "’", "'")
    subtokens = Words.of(
        pc.replace_substring_regex(normalized, r"[^\pL\pM\pN']|\B'|'\B", r" \0 ")
    )
    codes = (
        pa.LargeListArray.from_arrays(
            tasks.lengths_to_offsets(subtokens.counts), subtokens.codes
        )
        .take(raw_words.codes)
        .flatten()
    )
    text_indices = np.repeat(raw_words.owners, subtokens.counts[raw_words.codes])
    return Words(
        subtokens.vocabulary,
        to_numpy(codes),
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def _generate_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the terms matching each word: the word itself, then its stem of each length. Null where there is none."""
    lengths = to_numpy(pc.utf8_length(words)) * to_numpy(pc.utf8_is_alnum(words))
    yield pc.if_else(lengths > 1, words, None)
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(lengths > length, stems, None)


def _lookup_words(words: pa.Array, mapping: dict[str, float]) -> np.ndarray:
    indices = pc.index_in(words, pa.array(list(mapping), words.type)).fill_null(-1)
    return np.array([*mapping.values(), 0])[to_numpy(indices)]


def _distinct_words(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary and the distinct (text index, word code) pairs as two parallel arrays."""
    tokens = _tokens(batch["text"])
    return tokens.vocabulary, *np.divmod(
        tasks.distinct(tokens.owners << 32 | tokens.codes), 2**32
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    for batch in tasks.rebatch_by_bytes(batches):
        vocabulary, text_indices, word_codes = _distinct_words(batch)
        counts = np.bincount(word_codes * 2 + to_numpy(batch["label"])[text_indices])
        group_codes, group_labels = np.divmod(np.flatnonzero(counts), 2)
        for terms in _generate_terms(vocabulary):
            rows = pa.table(
                {
                    "term": terms.take(group_codes),
                    "label": group_labels,
                    "n": counts[counts > 0],
                }
            ).drop_null()
            yield rows.group_by(["term", "label"], use_threads=False).aggregate(
                [("n", "sum")]
            ).columns


def _find_candidate_terms(examples: DataFrame) -> DataFrame:
    """Return the terms that occur mostly in toxic examples.

    An occurrence is a distinct word in a document that the term matches. ``uses`` counts occurrences in toxic
    documents, ``clean`` counts the rest, and ``lead`` is the difference. ``need`` weights each toxic occurrence by its
    document's residual weight, which starts at 1 and decays as selected terms match the document.
    """
    counts_df = tasks.map_batches(
        examples.select("text", "label"),
        _count_terms,
        "term string, label int, n bigint",
    )
    label_sums = [
        F.sum(F.col("n") * (F.col("label") == label).cast("int")) for label in (1, 0)
    ]
    totals_df = counts_df.groupBy("term").agg(
        label_sums[0].alias("uses"), label_sums[1].alias("clean")
    )
    toxic_count = F.col("uses")
    clean_count = F.col("clean")
    candidates_df = totals_df.filter(
        (toxic_count >= 2)
        & (toxic_count > _MIN_PRECISION * (toxic_count + clean_count))
    )
    return candidates_df.withColumns(
        {"lead": toxic_count - clean_count, "need": toxic_count.cast("double")}
    )


def _find_uncovered_words(
    chosen: dict[str, float], batch: pa.RecordBatch
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`_distinct_words`, but drop words matched by a selected term and add each pair's residual weight."""
    vocabulary, text_indices, word_codes = _distinct_words(batch)
    is_covered = np.any(
        [_lookup_words(terms, chosen) for terms in _generate_terms(vocabulary)], axis=0
    )[word_codes]
    residuals = _RESIDUAL_AFTER_MATCH ** np.bincount(
        text_indices[is_covered], minlength=len(batch)
    )
    return (
        vocabulary,
        text_indices[~is_covered],
        word_codes[~is_covered],
        residuals[text_indices[~is_covered]],
    )


def _aggregate_uncovered_occurrences(
    toxic_df: DataFrame, chosen: dict[str, float]
) -> DataFrame:
    """Recompute each term's ``uses`` and ``need`` over the occurrences that no selected term covers."""
    counts_df = tasks.map_batches(
        toxic_df,
        partial(_count_uncovered_occurrences, chosen),
        "term string, uses bigint, need double",
    )
    return counts_df.groupBy("term").agg(
        F.sum("uses").alias("uses"), F.sum("need").alias("need")
    )


def _count_uncovered_occurrences(
    chosen: dict[str, float], batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    for batch in tasks.rebatch_by_bytes(batches):
        vocabulary, _, word_codes, residuals = _find_uncovered_words(chosen, batch)
        distinct_codes = tasks.distinct(word_codes)
        sums = {
            "uses": np.bincount(word_codes)[distinct_codes],
            "need": np.bincount(word_codes, residuals)[distinct_codes],
        }
        for terms in _generate_terms(vocabulary):
            rows = pa.table({"term": terms.take(distinct_codes), **sums}).drop_null()
            yield rows.group_by("term", use_threads=False).aggregate(
                [(name, "sum") for name in sums]
            ).columns


def _find_occurrences(
    chosen: dict[str, float], wanted: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    for batch in tasks.rebatch_by_bytes(batches):
        vocabulary, text_indices, word_codes, residuals = _find_uncovered_words(
            chosen, batch
        )
        for terms in _generate_terms(vocabulary):
            term_ids = to_numpy(pc.index_in(terms, wanted).fill_null(-1))[word_codes]
            is_match = term_ids >= 0
            yield batch["doc_id"].take(text_indices[is_match]), word_codes[
                is_match
            ], term_ids[is_match], residuals[is_match]


def _precision(residual, clean_count, base_rate: float):
    """Compute a term's smoothed precision. Accepts Spark columns or NumPy arrays."""
    return (residual + base_rate) / (residual + clean_count + 1)


def _gain(residual, clean_count, base_rate: float, log: Callable):
    """Compute a term's log-likelihood ratio against the base rate, for columns or arrays with the matching ``log``."""
    precision = _precision(residual, clean_count, base_rate)
    return residual * log(precision / base_rate) + clean_count * log(
        (1 - precision) / (1 - base_rate)
    )


def _prune_candidates(terms_df: DataFrame, base_rate: float) -> DataFrame:
    """Keep the terms that could still be selected and add ``ceiling``, an upper bound on each term's future gain.

    A term's residual weight (``need``) never increases, and its gain grows as precision moves away from ``base_rate``.
    The gain therefore peaks either at the current residual or at the lowest one that meets the precision threshold.
    """
    clean_count = F.col("clean")
    min_residual = F.greatest(
        (_MIN_PRECISION * (clean_count + 1) - base_rate) / (1 - _MIN_PRECISION),
        F.lit(0.0),
    )
    upper_bound = (
        F.greatest(
            *(
                _gain(residual, clean_count, base_rate, F.log)
                for residual in (F.col("need"), min_residual)
            )
        )
        + _ROUNDING_TOLERANCE
    )
    # A more specific term can be selected with a gain slightly below the minimum.
    return terms_df.withColumn("ceiling", upper_bound).filter(
        F.col("ceiling") >= _NEAR_BEST_RATIO * _MIN_GAIN
    )


def _build_shortlist(
    candidates_df: DataFrame, max_terms: int, max_occurrences: int
) -> tuple[pa.Table, float]:
    """Return the top terms by ``ceiling`` within both limits, in tie-break order, and the next ``ceiling`` (or 0)."""
    top_terms = (
        candidates_df.orderBy(F.desc("ceiling"), "term").limit(max_terms + 1).toArrow()
    )
    count = min(
        max_terms,
        int(
            np.cumsum(to_numpy(top_terms["uses"])).searchsorted(
                max_occurrences, "right"
            )
        ),
    )
    max_excluded_gain = (
        top_terms["ceiling"][count].as_py() if count < len(top_terms) else 0.0
    )
    return (
        top_terms[:count].sort_by([("lead", "descending"), ("term", "ascending")]),
        max_excluded_gain,
    )


def _select_terms_greedily(
    occurrences: pa.Table,
    shortlist: pa.Table,
    base_rate: float,
    max_excluded_gain: float,
) -> dict[str, float]:
    """Greedily select terms, with strengths, until none beats chance or a term outside the shortlist could be next."""
    terms = shortlist["term"].to_pylist()
    clean_counts = to_numpy(shortlist["clean"])
    chosen = {}
    _, first_indices, doc_indices = np.unique(
        to_numpy(occurrences["doc_id"]), return_index=True, return_inverse=True
    )
    occurrence_ids = np.unique(
        doc_indices << 32 | to_numpy(occurrences["word"]), return_inverse=True
    )[1]
    term_ids = to_numpy(occurrences["term"])
    residuals = to_numpy(occurrences["need"])[first_indices]
    while len(term_ids):
        stats = (
            np.bincount(term_ids, residuals[doc_indices], len(clean_counts)),
            clean_counts,
            base_rate,
        )
        gains = np.round(_gain(*stats, np.log), _ROUNDING_DIGITS) * (
            _precision(*stats) > _MIN_PRECISION
        )
        if (
            gains.max() < _MIN_GAIN
            or _NEAR_BEST_RATIO * gains.max() <= max_excluded_gain
        ):
            break
        # A short stem would also match out-of-sample words, so prefer a more specific term with nearly the same gain.
        stem = terms[gains.argmax()].removesuffix("*")
        near_best_ids = (
            term_id
            for term_id in np.flatnonzero(gains >= _NEAR_BEST_RATIO * gains.max())
            if terms[term_id].startswith(stem)
        )
        best_id = max(
            near_best_ids,
            key=lambda term_id: (not terms[term_id].endswith("*"), len(terms[term_id])),
        )
        is_match = term_ids == best_id
        chosen[terms[best_id]] = _term_strength(is_match.sum(), clean_counts[best_id])
        residuals *= _RESIDUAL_AFTER_MATCH ** np.bincount(
            doc_indices[is_match], minlength=len(residuals)
        )
        is_uncovered = ~np.isin(occurrence_ids, occurrence_ids[is_match])
        doc_indices = doc_indices[is_uncovered]
        occurrence_ids = occurrence_ids[is_uncovered]
        term_ids = term_ids[is_uncovered]
    return chosen


def _select_next_term(candidates_df: DataFrame, base_rate: float) -> dict[str, float]:
    """Run one step of :func:`_select_terms_greedily` in Spark, for when the competing terms exceed the shortlist."""
    stats = (F.col("need"), F.col("clean"), base_rate)
    term = F.col("term")
    gain = F.col("gain")
    eligible_df = candidates_df.filter(_precision(*stats) > _MIN_PRECISION)
    scored_df = eligible_df.withColumn(
        "gain", F.round(_gain(*stats, F.log), _ROUNDING_DIGITS)
    )
    top_row = (
        scored_df.filter(gain >= _MIN_GAIN)
        .orderBy(gain.desc(), F.desc("lead"), term)
        .first()
    )
    if top_row is None:
        return {}
    near_best_df = scored_df.filter(
        (gain >= _NEAR_BEST_RATIO * top_row.gain)
        & term.startswith(top_row.term.removesuffix("*"))
    )
    selected_row = near_best_df.orderBy(
        term.endswith("*"), F.length(term).desc(), F.desc("lead"), term
    ).first()
    return {selected_row.term: _term_strength(selected_row.uses, selected_row.clean)}


def _term_strength(toxic_count: int, clean_count: int) -> float:
    return float(toxic_count / (toxic_count + clean_count + 1))
